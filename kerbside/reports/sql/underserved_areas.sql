-- uses: unique_locations, positions, snapshots
WITH cells AS (
    SELECT floor(lon * 128)::BIGINT AS cell_x, floor(lat * 128)::BIGINT AS cell_y, count(*) AS sites
    FROM unique_locations
    GROUP BY ALL
),
centres AS (SELECT *, (cell_x + 0.5) / 128 AS lon, (cell_y + 0.5) / 128 AS lat FROM cells),
served AS (
    SELECT cell_x, cell_y, sites, count(DISTINCT if(metres(c, p) <= 500, timestamp_sgt, NULL)) AS served_snapshots
    FROM positions p, centres c
    GROUP BY ALL
),
exits AS (
    SELECT cell_x, cell_y, min(metres(c, e)) AS nearest_exit_m
    FROM centres c, unique_locations e
    WHERE location_type = 'mrt_station_exit'
    GROUP BY ALL
)
SELECT served.*, 100 * served_snapshots / total AS pct_served, nearest_exit_m
FROM served LEFT JOIN exits USING (cell_x, cell_y), (SELECT count(*) AS total FROM snapshots)
WHERE served_snapshots < total / 2
