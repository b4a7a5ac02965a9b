-- uses: unique_locations, newest_taxi_rows
SELECT location_id, t.*, metres(s, t) AS distance_m
FROM unique_locations s, newest_taxi_rows t
WHERE distance_m <= 500
