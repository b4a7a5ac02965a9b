-- uses: taxi_availability, hawker_centres, mrt_station_exits, tourist_attractions, all_locations
WITH points AS (
    SELECT 'taxi_availability' AS model, lon, lat FROM taxi_availability
    UNION ALL SELECT 'hawker_centres', lon, lat FROM hawker_centres
    UNION ALL SELECT 'mrt_station_exits', lon, lat FROM mrt_station_exits
    UNION ALL SELECT 'tourist_attractions', lon, lat FROM tourist_attractions
    UNION ALL SELECT 'all_locations', lon, lat FROM all_locations
)
SELECT model, lon AS longitude, lat AS latitude,
    printf('Point (%.6f, %.6f) is outside Singapore bounds', lon + 0.0, lat + 0.0) AS error_message
FROM points
WHERE lon < 103.59 OR lon > 104.07 OR lat < 1.13 OR lat > 1.47
