-- uses: taxi_rows
SELECT timestamp_sgt, lon, lat FROM taxi_rows
