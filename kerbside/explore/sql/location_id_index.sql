-- uses: all_locations
SELECT location_id, location_name, count(*) AS locations FROM all_locations GROUP BY ALL
