-- uses: all_locations
WITH sights AS (SELECT * FROM all_locations WHERE location_type = 'tourist_attraction'),
best AS (
    SELECT DISTINCT ON (s.location_id, n.location_type) s.location_id AS sight_id, n.*, metres(s, n) AS m
    FROM sights s, all_locations n
    ORDER BY m NULLS LAST, n.location_id, n.location_name, n.location_description, n.address
)
SELECT s.*,
    e.location_id AS nearest_mrt_location_id, e.location_name AS nearest_mrt_name,
    e.location_description AS nearest_mrt_description,
    e.m AS distance_to_nearest_mrt_m, floor(e.m + 0.5) AS distance_to_nearest_mrt_m_rounded,
    h.location_id AS nearest_hawker_location_id, h.location_name AS nearest_hawker_name,
    h.location_description AS nearest_hawker_description, h.address AS nearest_hawker_address,
    h.m AS distance_to_nearest_hawker_m, floor(h.m + 0.5) AS distance_to_nearest_hawker_m_rounded,
    CASE WHEN e.m <= 500 THEN 'Very Close (≤500m)' WHEN e.m <= 1000 THEN 'Close (≤1000m)'
        WHEN e.m <= 2000 THEN 'Moderate (≤2000m)' ELSE 'Far (>2000m)' END AS mrt_proximity_category,
    CASE WHEN h.m <= 300 THEN 'Very Close (≤300m)' WHEN h.m <= 800 THEN 'Close (≤800m)'
        WHEN h.m <= 1500 THEN 'Moderate (≤1500m)' ELSE 'Far (>1500m)' END AS hawker_proximity_category
FROM sights s
LEFT JOIN best e ON e.sight_id = s.location_id AND e.location_type = 'mrt_station_exit'
LEFT JOIN best h ON h.sight_id = s.location_id AND h.location_type = 'hawker_centre'
