-- uses: place_features
SELECT source, retrieved_at, properties ->> 'Name' AS feature_name, unnest(map_keys(cells)) AS header,
    unnest(map_values(cells)) AS field_value
FROM place_features
WHERE source != 'raw_hawker_centres'
