-- uses: fetched_sites, reloads
SELECT DISTINCT ON (location_id) location_id, location_type, location_name, address, location_description, lon, lat,
    min(reload_time) OVER (PARTITION BY location_id) AS first_seen, reload_time AS last_seen,
    next_reload IS NULL AS is_active
FROM fetched_sites JOIN reloads USING (location_type, reload_time)
ORDER BY reload_time DESC
