-- uses: unique_locations, point_districts
SELECT location_id, district_id, metres(s, c) AS distance_to_centre_m
FROM unique_locations s
JOIN point_districts USING (lon, lat)
JOIN (SELECT district_id, centre_lon AS lon, centre_lat AS lat FROM districts) c USING (district_id)
