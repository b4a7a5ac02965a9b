-- uses: taxi_documents
WITH marked AS (
    SELECT *,
        coalesce(epoch(timestamp_sgt - lag(timestamp_sgt) OVER in_order) > 300, true) AS opens
    FROM taxi_documents
    WHERE dataset_id IS NOT NULL AND timestamp_sgt IS NOT NULL
    WINDOW in_order AS (PARTITION BY dataset_id ORDER BY timestamp_sgt)
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY dataset_id ORDER BY timestamp_sgt) AS run FROM marked)
SELECT dataset_id, min(timestamp_sgt) AS session_start, max(timestamp_sgt) AS session_end, count(*) AS documents,
    count(*) FILTER (api_status IS DISTINCT FROM 'healthy') AS unhealthy_documents
FROM numbered
GROUP BY dataset_id, run
