-- uses: fetched_locations, weather_forecasts
SELECT 'history_location' AS relation, location_id AS orphan_key, count(*) AS child_rows
FROM fetched_locations
WHERE location_id IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(is_newest)
UNION ALL
SELECT 'weather_area', area, count(*)
FROM weather_forecasts
WHERE area NOT IN (SELECT district_name FROM districts)
GROUP BY ALL
