-- uses: raw_documents
SELECT source, dataset_id, count(*) AS documents, coalesce(sum(strlen(data)), 0)::BIGINT AS data_bytes,
    min(retrieved_at) AS first_fetch, max(retrieved_at) AS last_fetch
FROM (FROM raw_documents UNION ALL BY NAME SELECT 'raw_weather_forecasts' AS source, * FROM raw_weather_forecasts)
GROUP BY ALL
