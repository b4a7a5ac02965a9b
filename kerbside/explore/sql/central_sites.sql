-- uses: unique_locations, site_districts
SELECT district_id, location_id, location_type, location_name
FROM site_districts JOIN unique_locations USING (location_id)
WHERE distance_to_centre_m <= 1000
