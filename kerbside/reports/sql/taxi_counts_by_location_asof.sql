-- uses: asof_snapshot_join, fetched_sites, positions
SELECT timestamp_sgt, location_id, reload_time, count(*) FILTER (m <= 100) AS taxis_within_100m,
    count(*) FILTER (m <= 500) AS taxis_within_500m, count(*) FILTER (m <= 1000) AS taxis_within_1km
FROM (
    SELECT timestamp_sgt, location_id, reload_time, metres(s, p) AS m
    FROM asof_snapshot_join
    JOIN fetched_sites s USING (location_type, reload_time)
    JOIN positions p USING (timestamp_sgt)
)
GROUP BY ALL
