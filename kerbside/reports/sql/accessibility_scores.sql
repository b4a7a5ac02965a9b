-- uses: observations, site_pairs
WITH taxi AS (
    SELECT location_id,
        avg(CASE WHEN nearest_m <= 50 THEN 4 WHEN nearest_m <= 150 THEN 3 WHEN nearest_m <= 300 THEN 2
            WHEN nearest_m <= 500 THEN 1 ELSE 0 END) AS points
    FROM observations
    GROUP BY ALL
),
metro AS (
    SELECT location_id, location_type, min(m) FILTER (other_type = 'mrt_station_exit') AS m
    FROM site_pairs
    WHERE location_type != 'mrt_station_exit'
    GROUP BY ALL
)
SELECT location_id, location_type, coalesce(points, 0) AS taxi_points,
    CASE WHEN m <= 500 THEN 3 WHEN m <= 1000 THEN 2 WHEN m <= 2000 THEN 1 ELSE 0 END AS mrt_points,
    50 * taxi_points / 4 + 50 * mrt_points / 3 AS score
FROM metro LEFT JOIN taxi USING (location_id)
