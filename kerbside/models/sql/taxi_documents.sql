-- uses: raw_documents
WITH read AS (
    SELECT dataset_id, retrieved_at, created_at, data,
        features[1] ->> '$.properties.timestamp' AS written_time,
        try_cast(features[1] ->> '$.properties.taxi_count' AS DOUBLE) AS written_count,
        features[1] ->> '$.properties.api_info.status' AS api_status,
        coalesce(json_extract(features[1], '$.geometry.coordinates[*]'), []) AS elements
    FROM raw_documents
    WHERE source = 'raw_taxi_availability'
)
SELECT *,
    try_cast(regexp_replace(written_time, '(T[0-9:.]+)(Z|[+-][0-9:]+)$', '\1') AS TIMESTAMP) AS timestamp_sgt,
    if(written_count = floor(written_count), try_cast(written_count AS BIGINT), NULL) AS taxi_count,
    len([e FOR e IN elements IF isfinite(try_cast(e ->> 0 AS DOUBLE) + try_cast(e ->> 1 AS DOUBLE))]) AS delivered
FROM read
