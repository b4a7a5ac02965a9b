-- uses: site_pairs
SELECT DISTINCT ON (location_id) location_id, other_id AS neighbour_id, m AS distance_m
FROM site_pairs
WHERE location_type = 'hawker_centre' AND other_type = 'mrt_station_exit'
ORDER BY m, other_id
