-- uses: unique_locations, positions
-- Every site at every snapshot, against all of that snapshot's positions.
SELECT timestamp_sgt, location_id, location_type,
    count(*) FILTER (m <= 100) AS taxis_within_100m, count(*) FILTER (m <= 500) AS taxis_within_500m,
    count(*) FILTER (m <= 1000) AS taxis_within_1km, min(m) AS nearest_m, count(*) AS total_taxis
FROM (SELECT timestamp_sgt, location_id, location_type, metres(s, p) AS m FROM positions p, unique_locations s)
GROUP BY ALL
