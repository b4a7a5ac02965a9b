-- uses: taxi_documents
SELECT written_time AS written, timestamp_sgt, count(*) AS documents FROM taxi_documents GROUP BY ALL
