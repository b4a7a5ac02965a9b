-- uses: taxi_availability, all_locations
WITH failing AS (
    SELECT 'taxi_availability' AS model, *,
        unnest([if(timestamp_sgt IS NULL, 'timestamp_sgt', NULL), if(lon IS NULL, 'taxi_coords', NULL)]) AS column_name
    FROM taxi_availability
    UNION ALL BY NAME
    SELECT 'all_locations' AS model, *,
        unnest([
            if(location_id IS NULL, 'location_id', NULL), if(location_name IS NULL, 'location_name', NULL),
            if(location_type IS NULL, 'location_type', NULL), if(lon IS NULL, 'location_coords', NULL)
        ]) AS column_name
    FROM all_locations
)
SELECT model, column_name, timestamp_sgt, location_id, location_name, location_type, lon, lat
FROM failing
WHERE column_name IS NOT NULL
