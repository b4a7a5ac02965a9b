-- uses: newest_taxi_rows
SELECT lon, lat, count(*) AS taxis FROM newest_taxi_rows WHERE lon IS NOT NULL GROUP BY ALL
