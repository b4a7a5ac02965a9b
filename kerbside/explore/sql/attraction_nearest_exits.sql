-- uses: site_pairs
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY m, other_id)::INT AS closeness_rank,
    other_id AS neighbour_id, m AS distance_m
FROM site_pairs
WHERE location_type = 'tourist_attraction' AND other_type = 'mrt_station_exit'
QUALIFY closeness_rank <= 3
