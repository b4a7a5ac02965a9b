-- uses: taxi_documents
SELECT timestamp_sgt, taxi_count FROM taxi_documents
