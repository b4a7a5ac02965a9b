-- uses: raw_documents
SELECT source, retrieved_at::DATE AS fetch_date,
    CASE WHEN coalesce(data, '') = '' THEN 'no_data' WHEN doc IS NULL THEN 'invalid_json'
        WHEN len(features) = 0 THEN 'no_features' WHEN retrieved_at IS NULL THEN 'no_fetch_time'
        ELSE 'ok' END AS verdict,
    count(*) AS documents, sum(len(features))::BIGINT AS features
FROM raw_documents
GROUP BY 1, 2, 3
