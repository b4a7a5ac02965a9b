-- uses: unique_locations, observations
SELECT location_id, location_type, location_name, coalesce(sum(taxis_within_100m), 0)::BIGINT AS taxi_sightings,
    count(*) FILTER (taxis_within_100m > 0) AS snapshots_with_taxi, avg(taxis_within_100m) AS avg_taxis,
    rank() OVER (PARTITION BY location_type ORDER BY taxi_sightings DESC) AS popularity_rank
FROM unique_locations LEFT JOIN observations USING (location_id, location_type)
GROUP BY 1, 2, 3
