-- Every raw row with its feed's name. doc is null unless data is one whole JSON value.
WITH raw AS (
    SELECT 'raw_taxi_availability' AS source, * FROM raw_taxi_availability
    UNION ALL SELECT 'raw_hawker_centres', * FROM raw_hawker_centres
    UNION ALL SELECT 'raw_mrt_station_exits', * FROM raw_mrt_station_exits
    UNION ALL SELECT 'raw_tourist_attractions', * FROM raw_tourist_attractions
)
SELECT *, try_cast(data AS JSON) AS doc, coalesce(json_extract(doc, '$.features[*]'), []) AS features
FROM raw
