-- uses: unique_locations, current_spots
SELECT location_id, min(metres(s, t)) AS distance_m FROM unique_locations s, current_spots t GROUP BY ALL
