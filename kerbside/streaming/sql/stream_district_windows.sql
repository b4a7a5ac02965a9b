-- uses: located_positions
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp_sgt) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, district_id,
    count(*) AS positions, count(DISTINCT timestamp_sgt) AS snapshots
FROM located_positions, (VALUES (0), (5), (10)) AS slides(back)
GROUP BY 1, 3
