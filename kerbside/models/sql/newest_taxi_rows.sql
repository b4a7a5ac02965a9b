-- uses: taxi_availability
SELECT * FROM taxi_availability QUALIFY timestamp_sgt = max(timestamp_sgt) OVER ()
