-- uses: taxi_counts, taxi_counts_by_location, tourist_attractions_proximity
WITH nulls AS (
    SELECT 'taxi_counts' AS model, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM taxi_counts) ON *)
    UNION ALL SELECT 'taxi_counts_by_location', * FROM (
        UNPIVOT (
            SELECT count(*)
                - count(COLUMNS('^(timestamp_sgt|location_(id|name|type)|lon|taxis_.*|total_.*|.*category)$')) AS "\0"
            FROM taxi_counts_by_location
        ) ON *)
    UNION ALL SELECT 'tourist_attractions_proximity', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS('^(location_(id|name|type)|lon|.*category)$')) AS "\0"
            FROM tourist_attractions_proximity
        ) ON *)
),
strays AS (
    SELECT 'taxi_counts_by_location' AS model, 'location_type' AS name, count(DISTINCT location_type) AS value
    FROM taxi_counts_by_location
    WHERE location_type NOT IN ('hawker_centre', 'mrt_station_exit', 'tourist_attraction')
    UNION ALL
    SELECT 'taxi_counts_by_location', 'nearest_taxi_distance_category', count(DISTINCT nearest_taxi_distance_category)
    FROM taxi_counts_by_location
    WHERE nearest_taxi_distance_category NOT IN (
        'Very Close (≤50m)', 'Close (≤150m)', 'Moderate (≤300m)', 'Far (≤500m)', 'Very Far (>500m)')
    UNION ALL
    SELECT 'tourist_attractions_proximity', 'location_type', count(DISTINCT location_type)
    FROM tourist_attractions_proximity
    WHERE location_type != 'tourist_attraction'
    UNION ALL
    SELECT 'tourist_attractions_proximity', 'mrt_proximity_category', count(DISTINCT mrt_proximity_category)
    FROM tourist_attractions_proximity
    WHERE mrt_proximity_category NOT IN ('Very Close (≤500m)', 'Close (≤1000m)', 'Moderate (≤2000m)', 'Far (>2000m)')
    UNION ALL
    SELECT 'tourist_attractions_proximity', 'hawker_proximity_category', count(DISTINCT hawker_proximity_category)
    FROM tourist_attractions_proximity
    WHERE hawker_proximity_category NOT IN ('Very Close (≤300m)', 'Close (≤800m)', 'Moderate (≤1500m)', 'Far (>1500m)')
)
SELECT model, if(name = 'lon', 'location_coords', name) AS column_name, check_name, 'error' AS severity,
    value AS failures, if(value = 0, 'PASS', 'ERROR') AS status
FROM (SELECT *, 'not_null' AS check_name FROM nulls UNION ALL SELECT *, 'accepted_values' FROM strays)
