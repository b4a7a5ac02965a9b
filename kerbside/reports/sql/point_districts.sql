-- uses: positions, unique_locations
-- The district of every point of a position or a site that has one, by counting the edges east of it.
WITH polygons AS (
    SELECT district_id, unnest(parts) AS rings, generate_subscripts(parts, 1) AS part
    FROM (
        SELECT district_id, try_cast(try_cast(boundary AS JSON) -> '$.coordinates' AS DOUBLE[][][][]) AS parts
        FROM districts
    )
),
edges AS (
    SELECT district_id, part, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT district_id, part, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM (SELECT district_id, part, unnest(rings) AS ring FROM polygons)
    )
),
points AS (SELECT lon, lat FROM positions UNION SELECT lon, lat FROM unique_locations),
holders AS (
    SELECT lon, lat, district_id
    FROM points JOIN edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
    GROUP BY lon, lat, district_id, part
    HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
        OR bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT lon, lat, min(district_id) AS district_id FROM holders GROUP BY ALL
