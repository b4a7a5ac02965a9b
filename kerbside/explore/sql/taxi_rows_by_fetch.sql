-- uses: taxi_rows
SELECT dataset_id, retrieved_at, timestamp_sgt, lon, lat FROM taxi_rows
