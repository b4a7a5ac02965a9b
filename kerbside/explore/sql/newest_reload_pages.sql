-- uses: raw_documents
SELECT source, dataset_id, retrieved_at, created_at, strlen(data)::INT AS data_bytes
FROM raw_documents
WHERE source != 'raw_taxi_availability'
QUALIFY retrieved_at IS NOT DISTINCT FROM max(if(len(features) > 0, retrieved_at, NULL)) OVER (PARTITION BY source)
