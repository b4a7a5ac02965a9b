-- uses: taxi_documents
WITH winners AS (
    SELECT DISTINCT dataset_id, timestamp_sgt, retrieved_at, data, taxi_count
    FROM taxi_documents
    WHERE dataset_id IS NOT NULL AND timestamp_sgt IS NOT NULL AND taxi_count IS NOT NULL
    QUALIFY retrieved_at IS NOT DISTINCT FROM max(retrieved_at) OVER (PARTITION BY dataset_id, timestamp_sgt)
)
SELECT dataset_id, timestamp_sgt, retrieved_at, count(*) AS pages, sum(taxi_count)::BIGINT AS taxi_count
FROM winners
GROUP BY ALL
