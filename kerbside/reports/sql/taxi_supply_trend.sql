-- uses: taxi_counts
WITH series AS (
    SELECT timestamp_sgt, sum(taxi_count)::BIGINT AS taxis FROM taxi_counts WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT s.*, e.taxis AS then_taxis, epoch(s.timestamp_sgt - e.timestamp_sgt) AS age
    FROM series s, series e
    WHERE age >= 0 AND age < 86400
)
SELECT timestamp_sgt, taxis, taxis - arg_min(then_taxis, age) FILTER (age > 0 AND age <= 60) AS taxis_change,
    avg(then_taxis) FILTER (age < 900) AS avg_15m, min(then_taxis) AS min_24h, max(then_taxis) AS max_24h
FROM earlier
GROUP BY 1, 2
