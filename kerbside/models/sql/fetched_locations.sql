-- uses: place_features
-- The locations of every fetch, not only of the newest reload.
WITH typed AS (
    SELECT *, source[5:-2] AS location_type, location_type = 'hawker_centre' AS is_hawker FROM place_features
),
described AS (
    SELECT retrieved_at, is_newest,
        CASE location_type
            WHEN 'hawker_centre' THEN properties ->> 'NAME'
            WHEN 'mrt_station_exit' THEN cells['STATION_NA']
            ELSE cells['PAGETITLE']
        END AS location_name,
        location_type,
        CASE location_type
            WHEN 'hawker_centre' THEN properties ->> 'ADDRESS_MYENV'
            WHEN 'tourist_attraction' THEN cells['ADDRESS']
        END AS address,
        if(is_hawker, properties ->> 'ADDRESSSTREETNAME', NULL) AS street_name,
        if(is_hawker, properties ->> 'ADDRESSPOSTALCODE', NULL) AS postcode,
        CASE location_type
            WHEN 'hawker_centre' THEN properties ->> 'PHOTOURL'
            WHEN 'tourist_attraction' THEN cells['IMAGE_PATH']
        END AS photo_url,
        lon, lat,
        CASE location_type
            WHEN 'hawker_centre' THEN printf('Singapore hawker centre with %d food stalls', ifnull(stalls, 0))
            WHEN 'mrt_station_exit' THEN printf('MRT station exit: %s at %s', cells['EXIT_CODE'], location_name)
            ELSE ifnull(cells['OVERVIEW'], 'Tourist attraction in Singapore')
        END AS location_description
    FROM typed
)
SELECT
    CASE location_type
        WHEN 'hawker_centre' THEN 'HC_' || md5(location_name)
        WHEN 'mrt_station_exit' THEN 'MRT_' || md5(location_description)
        ELSE 'TA_' || md5(translate(location_name, ' ''', '_'))
    END AS location_id,
    *
FROM described
WHERE location_type != 'tourist_attraction' OR location_name IS NOT NULL
