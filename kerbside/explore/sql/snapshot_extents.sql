-- uses: positions
SELECT timestamp_sgt, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM positions
GROUP BY ALL
