-- uses: unique_locations, current_spots
WITH reached AS (
    SELECT location_name AS station_name, location_id, t.lon, t.lat, coalesce(taxis, 0) AS taxis
    FROM unique_locations s LEFT JOIN current_spots t ON metres(s, t) <= 500
    WHERE location_type = 'mrt_station_exit'
),
per_exit AS (SELECT station_name, location_id, sum(taxis)::BIGINT AS taxis FROM reached GROUP BY ALL),
per_station AS (
    SELECT station_name, sum(taxis)::BIGINT AS taxis_within_500m
    FROM (SELECT DISTINCT * EXCLUDE (location_id) FROM reached)
    GROUP BY ALL
)
SELECT station_name, count(*) AS exits, taxis_within_500m,
    first(location_id ORDER BY taxis DESC, location_id) AS best_exit_id, max(taxis) AS best_exit_taxis
FROM per_exit JOIN per_station USING (station_name)
GROUP BY ALL
