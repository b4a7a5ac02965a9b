-- uses: taxi_rows
SELECT timestamp_sgt, lon, lat
FROM taxi_rows
WHERE retrieved_at IS NOT DISTINCT FROM (SELECT max(retrieved_at) FROM taxi_rows)
