-- uses: place_features
SELECT properties ->> 'OBJECTID' AS objectid, properties ->> 'NAME' AS name,
    properties ->> 'ADDRESS_MYENV' AS address, properties ->> 'ADDRESSSTREETNAME' AS street_name,
    properties ->> 'ADDRESSPOSTALCODE' AS postcode, stalls AS num_cooked_food_stalls,
    properties ->> 'PHOTOURL' AS photo_url, lon, lat
FROM place_features
WHERE source = 'raw_hawker_centres' AND is_newest
