-- uses: taxi_counts, taxi_counts_by_location, tourist_attractions_proximity
SELECT 'taxi_counts' AS model, count(*) AS row_count, coalesce(sum(taxi_count), 0)::BIGINT AS control_total
FROM taxi_counts
UNION ALL
SELECT 'taxi_counts_by_location', count(*), coalesce(sum(taxis_within_1km), 0)::BIGINT FROM taxi_counts_by_location
UNION ALL
SELECT 'tourist_attractions_proximity', count(*), coalesce(sum(distance_to_nearest_mrt_m_rounded), 0)::BIGINT
FROM tourist_attractions_proximity
