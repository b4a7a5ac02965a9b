-- uses: taxi_documents
SELECT timestamp_sgt, count(*) AS documents, sum(copies - 1)::BIGINT AS dropped_rows, sum(delivered)::BIGINT AS taxis
FROM (SELECT dataset_id, data, timestamp_sgt, delivered, count(*) AS copies FROM taxi_documents GROUP BY ALL)
GROUP BY ALL
