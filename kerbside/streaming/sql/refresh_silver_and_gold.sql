-- uses: quality_report
WITH sizes AS (
    SELECT 'taxi_availability' AS model, count(*) AS row_count, max(timestamp_sgt) AS newest_time FROM taxi_availability
    UNION ALL SELECT 'taxi_availability_metadata', count(*), max(timestamp_sgt) FROM taxi_availability_metadata
    UNION ALL SELECT 'hawker_centres', count(*), NULL FROM hawker_centres
    UNION ALL SELECT 'mrt_station_exits', count(*), NULL FROM mrt_station_exits
    UNION ALL SELECT 'tourist_attractions', count(*), NULL FROM tourist_attractions
    UNION ALL SELECT 'all_locations', count(*), NULL FROM all_locations
    UNION ALL SELECT 'taxi_counts', count(*), max(timestamp_sgt) FROM taxi_counts
    UNION ALL SELECT 'taxi_counts_by_location', count(*), max(timestamp_sgt) FROM taxi_counts_by_location
    UNION ALL SELECT 'tourist_attractions_proximity', count(*), NULL FROM tourist_attractions_proximity
)
SELECT model, row_count, newest_time,
    count(*) FILTER (status = 'PASS') AS checks_passed, count(*) FILTER (status = 'WARN') AS checks_warned,
    count(*) FILTER (status = 'ERROR') AS checks_failed, sum(failures)::BIGINT AS failures
FROM sizes JOIN quality_report USING (model)
GROUP BY ALL
