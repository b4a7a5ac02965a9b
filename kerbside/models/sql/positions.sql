-- uses: taxi_rows
SELECT * FROM taxi_rows WHERE timestamp_sgt IS NOT NULL AND lon IS NOT NULL
