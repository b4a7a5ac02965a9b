-- uses: unique_locations, positions
WITH owners AS (
    SELECT DISTINCT ON (p.lon, p.lat) p.lon, p.lat, location_id AS owner, metres(p, s) AS m
    FROM (SELECT DISTINCT lon, lat FROM positions) p, unique_locations s
    WHERE m <= 1000
    ORDER BY m, location_id
),
caught AS (SELECT * FROM positions LEFT JOIN owners USING (lon, lat))
SELECT location_id, location_type, count(timestamp_sgt) AS positions, count(DISTINCT timestamp_sgt) AS snapshots,
    avg(m) AS avg_distance_m
FROM (SELECT location_id, location_type FROM unique_locations UNION ALL SELECT NULL, NULL)
LEFT JOIN caught ON owner IS NOT DISTINCT FROM location_id
GROUP BY ALL
