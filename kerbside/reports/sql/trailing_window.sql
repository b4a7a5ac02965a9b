-- uses: observations, snapshots
SELECT timestamp_sgt, location_id, taxis_within_100m, taxis_within_500m, taxis_within_1km,
    nearest_m AS distance_to_nearest_taxi_m, total_taxis
FROM observations
WHERE timestamp_sgt >= (SELECT max(timestamp_sgt) FROM snapshots) - INTERVAL 24 HOUR
