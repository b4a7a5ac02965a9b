-- uses: unique_locations
SELECT a.location_id, a.location_type, a.location_name,
    b.location_id AS other_id, b.location_type AS other_type, b.location_name AS other_name, metres(a, b) AS m
FROM unique_locations a, unique_locations b
