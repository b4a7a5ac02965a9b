-- uses: taxi_documents, taxi_rows
WITH hours AS (
    SELECT date_trunc('hour', retrieved_at) AS fetch_hour, count(*) AS documents,
        count(*) - count(timestamp_sgt) AS missing_time, count(*) - count(taxi_count) AS missing_count,
        sum(len(elements) - delivered)::BIGINT AS missing_points
    FROM taxi_documents
    GROUP BY ALL
),
strays AS (
    SELECT date_trunc('hour', retrieved_at) AS stray_hour, count(*) AS strays
    FROM taxi_rows WHERE NOT in_singapore GROUP BY ALL
)
SELECT hours.*, coalesce(strays, 0) AS outside_points,
    CASE WHEN greatest(missing_time, missing_count, missing_points) > 0 THEN 'ERROR' WHEN strays > 0 THEN 'WARN'
        ELSE 'PASS' END AS status
FROM hours LEFT JOIN strays ON fetch_hour IS NOT DISTINCT FROM stray_hour
