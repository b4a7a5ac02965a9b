-- uses: positions
WITH marked AS (
    SELECT lon, lat, timestamp_sgt, count(*) AS taxis,
        coalesce(epoch(timestamp_sgt - lag(timestamp_sgt) OVER in_order) > 60, true) AS opens
    FROM positions
    GROUP BY 1, 2, 3
    WINDOW in_order AS (PARTITION BY lon, lat ORDER BY timestamp_sgt)
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY lon, lat ORDER BY timestamp_sgt) AS run FROM marked)
SELECT lon, lat, min(timestamp_sgt) AS stay_start, max(timestamp_sgt) AS stay_end, count(*) AS snapshots,
    max(taxis) AS max_taxis
FROM numbered
GROUP BY lon, lat, run
HAVING count(*) >= 3
