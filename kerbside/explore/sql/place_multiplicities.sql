-- uses: all_locations
SELECT location_id, location_name, location_type, address, location_description, count(*) AS location_rows
FROM all_locations
GROUP BY ALL
