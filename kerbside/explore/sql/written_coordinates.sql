-- uses: place_features
SELECT source, nullif(x, 'NaN') AS longitude, nullif(y, 'NaN') AS latitude,
    nullif(try_cast(feature ->> '$.geometry.coordinates[2]' AS DOUBLE), 'NaN') AS altitude, count(*) AS features
FROM place_features
GROUP BY ALL
