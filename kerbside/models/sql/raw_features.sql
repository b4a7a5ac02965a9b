-- uses: raw_documents
WITH flat AS (SELECT source, retrieved_at, unnest(features) AS feature FROM raw_documents),
read AS (
    SELECT *,
        feature ->> '$.properties.Description' AS html,
        try_cast(feature ->> '$.geometry.coordinates[0]' AS DOUBLE) AS x,
        try_cast(feature ->> '$.geometry.coordinates[1]' AS DOUBLE) AS y
    FROM flat
)
SELECT *,
    if(isfinite(x) AND isfinite(y), x, NULL) AS lon,
    if(isfinite(x) AND isfinite(y), y, NULL) AS lat,
    retrieved_at IS NOT DISTINCT FROM max(retrieved_at) OVER (PARTITION BY source) AS is_newest
FROM read
