-- uses: raw_features
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM raw_features),
properties AS (
    SELECT source, retrieved_at, total, unnest(json_keys(feature, '$.properties')) AS property,
        lower(unnest(json_type(feature, '$.properties.*'))) AS kind
    FROM counted
)
SELECT source, property,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind END AS json_type,
    count(*) AS features, 100 * count(*) / max(total) AS pct_of_features,
    min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen
FROM properties
GROUP BY ALL
