-- uses: unique_locations, newest_taxi_rows
SELECT location_id, location_type, location_name, count(*) FILTER (m <= 100) AS taxis_within_100m,
    count(*) FILTER (m <= 500) AS taxis_within_500m, count(*) FILTER (m <= 1000) AS taxis_within_1km
FROM (SELECT s.*, metres(s, t) AS m FROM unique_locations s LEFT JOIN newest_taxi_rows t ON true)
GROUP BY ALL
