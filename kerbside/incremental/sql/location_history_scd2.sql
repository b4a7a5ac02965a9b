-- uses: fetched_sites, reloads
WITH numbered AS (
    SELECT *,
        reload_number - row_number() OVER (
            PARTITION BY location_id, location_name, address, location_description, lon, lat ORDER BY reload_time
        ) AS run
    FROM fetched_sites JOIN reloads USING (location_type, reload_time)
)
SELECT location_id, location_type, location_name, address, location_description, lon, lat,
    min(reload_time) AS valid_from, arg_max_null(next_reload, reload_time) AS valid_to,
    bool_or(next_reload IS NULL) AS is_current
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7, run
