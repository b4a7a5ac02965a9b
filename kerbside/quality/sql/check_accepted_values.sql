-- uses: taxi_documents
SELECT api_status, count(*) AS row_count, min(timestamp_sgt) AS first_seen, max(timestamp_sgt) AS last_seen
FROM taxi_documents
WHERE api_status != 'healthy'
GROUP BY ALL
