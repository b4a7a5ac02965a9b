-- uses: taxi_documents
-- What the first run adds.
SELECT timestamp_sgt, count(*) AS fetches, sum(len(elements))::BIGINT AS position_rows
FROM taxi_documents
GROUP BY ALL
