-- uses: unique_locations
SELECT location_id, district_id, metres(s, d) AS distance_m,
    row_number() OVER (PARTITION BY location_id ORDER BY distance_m, district_id)::INT AS closeness_rank
FROM unique_locations s, (SELECT district_id, centre_lon AS lon, centre_lat AS lat FROM districts) d
