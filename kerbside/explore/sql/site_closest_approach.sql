-- uses: observations
SELECT location_id, min(nearest_m) AS distance_m FROM observations GROUP BY ALL
