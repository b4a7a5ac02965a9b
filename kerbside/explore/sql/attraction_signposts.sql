-- uses: tourist_attractions_proximity
SELECT DISTINCT location_id, nearest_mrt_name AS station, floor(distance_to_nearest_mrt_m + 0.5)::BIGINT AS station_m,
    nearest_hawker_name AS food_court, floor(distance_to_nearest_hawker_m + 0.5)::BIGINT AS food_court_m
FROM tourist_attractions_proximity
