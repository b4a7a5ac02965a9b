-- uses: unique_locations, newest_taxi_rows
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY metres(s, t), t.lon, t.lat)::INT AS taxi_rank,
    t.lon, t.lat, metres(s, t) AS distance_m
FROM unique_locations s, newest_taxi_rows t
WHERE t.lon IS NOT NULL
QUALIFY taxi_rank <= 5
