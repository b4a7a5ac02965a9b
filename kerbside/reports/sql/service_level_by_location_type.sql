-- uses: observations
SELECT location_type, date_trunc('hour', timestamp_sgt) AS hour_start, count(*) AS observations,
    count(*) FILTER (nearest_m <= 100) AS served_100m, count(*) FILTER (nearest_m <= 500) AS served_500m,
    count(*) FILTER (nearest_m <= 1000) AS served_1km, 100 * served_500m / count(*) AS pct_served_500m
FROM observations
GROUP BY 1, 2
