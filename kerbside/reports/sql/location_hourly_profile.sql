-- uses: observations
SELECT location_id, hour(timestamp_sgt)::INT AS hour_of_day, count(*) AS snapshots, avg(taxis_within_500m) AS avg_taxis,
    min(taxis_within_500m) AS min_taxis, max(taxis_within_500m) AS max_taxis
FROM observations
GROUP BY ALL
