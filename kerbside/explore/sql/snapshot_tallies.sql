-- uses: taxi_rows
SELECT timestamp_sgt, count(*) AS taxi_rows, count(lon) AS with_point, count(*) FILTER (in_singapore) AS in_singapore
FROM taxi_rows
GROUP BY ALL
