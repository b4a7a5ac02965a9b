-- uses: taxi_availability_metadata, check_geo_bounds
WITH nulls AS (
    SELECT 'taxi_availability' AS model, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['timestamp_sgt', 'lon'])) AS "\0" FROM taxi_availability) ON *)
    UNION ALL SELECT 'taxi_availability_metadata', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(['timestamp_sgt', 'taxi_count'])) AS "\0" FROM taxi_availability_metadata
        ) ON *)
    UNION ALL SELECT 'hawker_centres', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(['objectid', 'name', 'num_cooked_food_stalls', 'lon'])) AS "\0"
            FROM hawker_centres
        ) ON *)
    UNION ALL SELECT 'mrt_station_exits', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(['station_name', 'exit_code', 'lon'])) AS "\0" FROM mrt_station_exits
        ) ON *)
    UNION ALL SELECT 'tourist_attractions', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['page_title', 'lon'])) AS "\0" FROM tourist_attractions) ON *)
    UNION ALL SELECT 'all_locations', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(['location_id', 'location_name', 'location_type', 'lon'])) AS "\0"
            FROM all_locations
        ) ON *)
),
named AS (
    SELECT *,
        CASE WHEN name != 'lon' THEN name WHEN model = 'taxi_availability' THEN 'taxi_coords'
            WHEN model = 'all_locations' THEN 'location_coords' ELSE 'coords' END AS column_name
    FROM nulls
),
checks AS (
    SELECT model, column_name, 'not_null' AS check_name, 'error' AS severity, value AS failures FROM named
    UNION ALL
    SELECT model, column_name, 'geo_bounds', if(model = 'tourist_attractions', 'error', 'warn'),
        (SELECT count(*) FROM check_geo_bounds g WHERE g.model = named.model)
    FROM named WHERE name = 'lon'
    UNION ALL
    SELECT 'all_locations', 'location_type', 'accepted_values', 'error', count(DISTINCT location_type)
    FROM all_locations WHERE location_type NOT IN ('hawker_centre', 'mrt_station_exit', 'tourist_attraction')
)
SELECT *, if(failures = 0, 'PASS', upper(severity)) AS status FROM checks
