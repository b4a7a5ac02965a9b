-- uses: taxi_availability, mrt_station_exits
WITH measured AS (
    SELECT p.lon, p.lat, min(metres(p, e)) AS m
    FROM (SELECT DISTINCT lon, lat FROM taxi_availability) p, mrt_station_exits e
    GROUP BY ALL
),
banded AS (
    SELECT timestamp_sgt::DATE AS snapshot_date,
        CASE WHEN m <= 100 THEN 'Very Close (≤100m)' WHEN m <= 500 THEN 'Close (≤500m)'
            WHEN m <= 1000 THEN 'Moderate (≤1000m)' WHEN m <= 2000 THEN 'Far (≤2000m)'
            ELSE 'Very Far (>2000m)' END AS category,
        count(*) AS taxis
    FROM taxi_availability LEFT JOIN measured USING (lon, lat)
    GROUP BY ALL
)
SELECT *, 100 * taxis / sum(taxis) OVER (PARTITION BY snapshot_date) AS pct_of_day FROM banded
