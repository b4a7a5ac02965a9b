-- uses: taxi_documents
SELECT dataset_id, timestamp_sgt::DATE AS snapshot_date, count(*) AS documents, count(taxi_count) AS compared,
    count(*) FILTER (taxi_count != delivered) AS mismatched,
    coalesce(sum(taxi_count), 0)::BIGINT AS reported_taxis,
    coalesce(sum(delivered) FILTER (taxi_count IS NOT NULL), 0)::BIGINT AS delivered_taxis,
    coalesce(max(abs(taxi_count - delivered)), 0) AS largest_difference
FROM taxi_documents
GROUP BY ALL
