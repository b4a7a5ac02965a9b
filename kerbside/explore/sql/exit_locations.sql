-- uses: all_locations
SELECT * FROM all_locations WHERE location_type = 'mrt_station_exit'
