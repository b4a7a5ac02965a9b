-- uses: taxi_documents
SELECT max(timestamp_sgt) AS newest_document, max(timestamp_sgt) FILTER (len(elements) > 0) AS newest_snapshot
FROM taxi_documents
