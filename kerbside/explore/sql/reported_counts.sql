-- uses: taxi_documents
SELECT timestamp_sgt AS reported_at, taxi_count AS free_taxis, api_status AS feed_status FROM taxi_documents
