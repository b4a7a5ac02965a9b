-- uses: unique_locations, hawker_nearest_exit
SELECT s.location_id, location_name, neighbour_id, distance_m
FROM unique_locations s LEFT JOIN hawker_nearest_exit n ON s.location_id = n.location_id AND distance_m <= 500
WHERE location_type = 'hawker_centre'
