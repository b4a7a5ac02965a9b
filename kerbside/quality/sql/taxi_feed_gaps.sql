-- uses: taxi_documents
WITH reports AS (
    SELECT DISTINCT dataset_id, timestamp_sgt FROM taxi_documents
    WHERE dataset_id IS NOT NULL AND timestamp_sgt IS NOT NULL
),
steps AS (
    SELECT dataset_id, timestamp_sgt AS gap_start,
        lead(timestamp_sgt) OVER (PARTITION BY dataset_id ORDER BY timestamp_sgt) AS gap_end
    FROM reports
)
SELECT *, floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds,
    (
        SELECT count(DISTINCT timestamp_sgt) FROM reports WHERE timestamp_sgt > gap_start AND timestamp_sgt < gap_end
    ) AS missed_reports
FROM steps
WHERE epoch(gap_end - gap_start) > 60
