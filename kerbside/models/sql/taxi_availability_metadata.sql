-- uses: taxi_documents
SELECT timestamp_sgt, taxi_count, api_status FROM taxi_documents
