-- uses: positions
SELECT floor(lon * 128)::BIGINT AS cell_x, floor(lat * 128)::BIGINT AS cell_y, count(*) AS positions,
    max(timestamp_sgt) AS last_seen
FROM positions
WHERE timestamp_sgt >= (SELECT max(timestamp_sgt) FROM positions) - INTERVAL 24 HOUR
GROUP BY ALL
