-- uses: unique_locations, site_pairs
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM site_pairs WHERE m <= 300),
reached AS (
    SELECT location_id, location_type, location_id AS member, location_type AS member_type FROM unique_locations
    UNION
    SELECT r.location_id, r.location_type, other_id, other_type FROM reached r JOIN links l ON l.location_id = member
)
SELECT location_id, location_type, min(member) AS cluster_id, count(*) AS cluster_size,
    bool_or(member_type = 'mrt_station_exit') AS has_mrt_exit
FROM reached
GROUP BY ALL
