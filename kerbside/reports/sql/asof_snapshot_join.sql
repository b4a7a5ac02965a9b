-- uses: snapshots, reloads, fetched_locations
WITH wanted AS (
    SELECT *, unnest(['hawker_centre', 'mrt_station_exit', 'tourist_attraction']) AS location_type FROM snapshots
),
sizes AS (SELECT location_type, retrieved_at AS reload_time, count(*) AS locations FROM fetched_locations GROUP BY ALL),
matched AS (
    SELECT w.*, max(reload_time) AS reload_time
    FROM wanted w LEFT JOIN reloads r ON r.location_type = w.location_type AND reload_time <= timestamp_sgt
    GROUP BY ALL
)
SELECT timestamp_sgt, location_type, reload_time, coalesce(locations, 0) AS locations, taxis
FROM matched LEFT JOIN sizes USING (location_type, reload_time)
