-- uses: all_locations, taxi_counts_by_location
SELECT c.location_name, c.location_type, taxis_within_500m, nearest_taxi_distance_category
FROM (SELECT * FROM all_locations WHERE location_type = 'hawker_centre') c
JOIN taxi_counts_by_location USING (location_id)
