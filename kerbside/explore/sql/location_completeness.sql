-- uses: all_locations
SELECT location_type, count(*) AS locations, count(location_id) AS with_id, count(address) AS with_address,
    count(photo_url) AS with_photo, count(lon) AS with_point
FROM all_locations
GROUP BY ALL
