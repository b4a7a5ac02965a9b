-- uses: taxi_availability, taxi_availability_metadata, hawker_centres, mrt_station_exits, tourist_attractions, all_locations
SELECT 'taxi_availability' AS model, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
    count(lon) AS rows_with_point
FROM taxi_availability t
UNION ALL SELECT 'taxi_availability_metadata', count(*), count(DISTINCT t), 0 FROM taxi_availability_metadata t
UNION ALL SELECT 'hawker_centres', count(*), count(DISTINCT t), count(lon) FROM hawker_centres t
UNION ALL SELECT 'mrt_station_exits', count(*), count(DISTINCT t), count(lon) FROM mrt_station_exits t
UNION ALL SELECT 'tourist_attractions', count(*), count(DISTINCT t), count(lon) FROM tourist_attractions t
UNION ALL SELECT 'all_locations', count(*), count(DISTINCT t), count(lon) FROM all_locations t
