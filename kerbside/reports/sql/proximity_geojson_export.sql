-- uses: taxi_counts_by_location
SELECT location_id, location_name, location_type, taxis_within_500m, nearest_taxi_distance_category,
    strftime(timestamp_sgt, '%Y-%m-%dT%H:%M:%S+08:00') AS observed_at, lon, lat
FROM taxi_counts_by_location
