-- uses: raw_documents
WITH feeds AS (
    SELECT source, dataset_id, if(source = 'raw_taxi_availability', 60, 86400) AS expected,
        max(retrieved_at) AS last_fetch, max(retrieved_at) FILTER (len(features) > 0) AS last_good_fetch,
        count(*) FILTER (
            epoch(created_at - retrieved_at) > if(source = 'raw_taxi_availability', 60, 86400)
        ) AS late_rows
    FROM raw_documents
    GROUP BY ALL
)
SELECT source, dataset_id, last_fetch, last_good_fetch,
    epoch(max(last_fetch) OVER () - last_good_fetch) AS age_seconds,
    CASE WHEN age_seconds IS NULL THEN 'missing' WHEN age_seconds <= 2 * expected THEN 'fresh'
        ELSE 'stale' END AS status,
    late_rows
FROM feeds
