-- uses: place_features
SELECT source, retrieved_at, feature ->> '$.geometry.type' AS geometry_type, count(*) AS features
FROM place_features
GROUP BY ALL
