-- uses: positions, snapshots
WITH tiles AS (
    SELECT zoom::INT AS zoom, floor((lon + 180) / 360 * pow(2, zoom))::BIGINT AS tile_x,
        floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, zoom))::BIGINT AS tile_y,
        hour(timestamp_sgt)::INT AS hour_of_day, count(*) AS positions
    FROM positions, range(11, 17) AS zooms(zoom)
    WHERE in_singapore
    GROUP BY ALL
)
SELECT *, tiles.positions / (SELECT count(*) FROM snapshots WHERE hour(timestamp_sgt) = hour_of_day) AS avg_taxis
FROM tiles
