-- uses: raw_documents
SELECT dataset_id, features[1] ->> '$.properties.format_version' AS format_version,
    features[1] ->> '$.geometry.type' AS geometry_type, features[1] ->> '$.properties.api_info.status' AS api_status,
    count(*) AS documents
FROM raw_documents
WHERE source = 'raw_taxi_availability'
GROUP BY ALL
