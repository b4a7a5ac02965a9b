-- uses: mrt_station_exits
SELECT station_name, exit_code, printf('MRT station exit: %s at %s', exit_code, station_name) AS location_description
FROM mrt_station_exits
