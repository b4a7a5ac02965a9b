-- uses: all_locations
SELECT * FROM all_locations WHERE location_id IS NOT NULL AND lon IS NOT NULL
