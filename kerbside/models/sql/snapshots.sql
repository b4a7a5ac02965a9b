-- uses: positions
SELECT timestamp_sgt, count(*) AS taxis FROM positions GROUP BY ALL
