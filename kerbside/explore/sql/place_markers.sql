-- uses: all_locations
SELECT DISTINCT ON (1, 2, 3, 4, 5) location_id, location_name, location_type, address, location_description, lon, lat
FROM all_locations
ORDER BY lon, lat
