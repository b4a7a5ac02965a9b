-- uses: place_features
SELECT properties ->> 'NUMBER_OF_COOKED_FOOD_STALLS' AS written, stalls, count(*) AS features
FROM place_features
WHERE source = 'raw_hawker_centres'
GROUP BY ALL
