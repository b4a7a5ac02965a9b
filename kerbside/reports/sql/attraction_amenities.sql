-- uses: site_pairs
SELECT location_id, location_name,
    count(*) FILTER (other_type = 'hawker_centre' AND m <= 800) AS hawker_centres_800m,
    count(*) FILTER (other_type = 'mrt_station_exit') AS exits_1km,
    count(DISTINCT other_name) FILTER (other_type = 'mrt_station_exit') AS stations_1km,
    count(*) FILTER (other_type = location_type AND other_id != location_id) AS attractions_1km
FROM site_pairs
WHERE location_type = 'tourist_attraction' AND m <= 1000
GROUP BY ALL
