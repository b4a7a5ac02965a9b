-- uses: unique_locations, taxi_counts_by_location
SELECT location_id, r.location_name, r.address, source_rows, taxis_within_500m
FROM taxi_counts_by_location r JOIN unique_locations USING (location_id)
