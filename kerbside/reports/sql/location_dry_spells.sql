-- uses: observations, snapshots
WITH marked AS (
    SELECT *,
        nearest_m <= 500
            OR coalesce(epoch(timestamp_sgt - lag(timestamp_sgt) OVER in_order), 61) > 60 AS breaks
    FROM observations
    WINDOW in_order AS (PARTITION BY location_id ORDER BY timestamp_sgt)
),
numbered AS (SELECT *, count_if(breaks) OVER (PARTITION BY location_id ORDER BY timestamp_sgt) AS run FROM marked)
SELECT location_id, min(timestamp_sgt) AS spell_start, max(timestamp_sgt) AS spell_end, count(*) AS snapshots,
    spell_end = (SELECT max(timestamp_sgt) FROM snapshots) AS is_ongoing
FROM numbered
WHERE nearest_m > 500
GROUP BY location_id, run
HAVING count(*) >= 3
