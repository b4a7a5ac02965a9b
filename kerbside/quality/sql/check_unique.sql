-- uses: hawker_centres, all_locations
SELECT *, count(*) AS row_count
FROM (
    SELECT 'hawker_centres' AS model, 'objectid' AS column_name, objectid AS repeated_value FROM hawker_centres
    UNION ALL SELECT 'all_locations', 'location_id', location_id FROM all_locations
)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
