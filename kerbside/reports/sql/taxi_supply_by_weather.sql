-- uses: taxi_availability_by_district, weather_forecasts
WITH labelled AS (
    SELECT DISTINCT ON (district_id, timestamp_sgt) district_id, taxis, forecast
    FROM taxi_availability_by_district
    LEFT JOIN weather_forecasts ON area = district_name AND valid_from <= timestamp_sgt AND timestamp_sgt < valid_to
    ORDER BY valid_from DESC
)
SELECT district_id, forecast, count(*) AS snapshots, avg(taxis) AS avg_taxis,
    avg_taxis / nullif(max(overall), 0) AS supply_ratio
FROM (SELECT *, avg(taxis) OVER (PARTITION BY district_id) AS overall FROM labelled)
GROUP BY 1, 2
