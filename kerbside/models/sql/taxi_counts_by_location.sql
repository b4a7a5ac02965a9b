-- uses: all_locations, newest_taxi_rows
WITH pairs AS (
    SELECT l.*, t.timestamp_sgt, t.lon IS NOT NULL AS has_taxi, metres(l, t) AS m
    FROM all_locations l, newest_taxi_rows t
),
places AS (
    SELECT timestamp_sgt, location_id, location_name, location_type, address, location_description,
        min([lon, lat]) FILTER (lon IS NOT NULL) AS point,
        [count(*) FILTER (m <= 100), count(*) FILTER (m <= 500), count(*) FILTER (m <= 1000)] AS counts,
        count(*) FILTER (has_taxi) AS total, min(m) AS nearest
    FROM pairs
    GROUP BY ALL
),
-- Shares in whole-number arithmetic, so that halves go up exactly.
shared AS (SELECT *, [(20000 * n + total) // nullif(2 * total, 0) / 100 FOR n IN counts] AS shares FROM places)
SELECT timestamp_sgt, location_id, location_name, location_type, address, location_description,
    point[1] AS lon, point[2] AS lat, timestamp_sgt AS taxi_data_timestamp,
    counts[1] AS taxis_within_100m, counts[2] AS taxis_within_500m, counts[3] AS taxis_within_1km,
    nearest AS distance_to_nearest_taxi_m,
    shares[1] AS pct_taxis_within_100m, shares[2] AS pct_taxis_within_500m, shares[3] AS pct_taxis_within_1km,
    total AS total_taxis_in_dataset,
    CASE WHEN nearest <= 50 THEN 'Very Close (≤50m)' WHEN nearest <= 150 THEN 'Close (≤150m)'
        WHEN nearest <= 300 THEN 'Moderate (≤300m)' WHEN nearest <= 500 THEN 'Far (≤500m)'
        ELSE 'Very Far (>500m)' END AS nearest_taxi_distance_category
FROM shared
