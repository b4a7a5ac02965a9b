-- uses: positions
SELECT lon, lat, count(*) AS sightings
FROM positions
GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM positions)
