-- uses: taxi_documents
SELECT timestamp_sgt, (api_status IS NOT DISTINCT FROM 'healthy')::INT AS is_healthy,
    (taxi_count IS NOT DISTINCT FROM 0)::INT AS is_empty
FROM taxi_documents
