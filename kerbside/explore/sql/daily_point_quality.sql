-- uses: taxi_rows
SELECT timestamp_sgt::DATE AS snapshot_date,
    (20000 * count(lon) + count(*)) // (2 * count(*)) / 100 AS pct_with_point,
    (20000 * count(*) FILTER (in_singapore) + count(lon)) // nullif(2 * count(lon), 0) / 100 AS pct_in_singapore
FROM taxi_rows
GROUP BY ALL
