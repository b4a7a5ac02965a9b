-- uses: fetched_locations
SELECT retrieved_at AS reload_time, is_newest,
    location_id, location_type, location_name, address, location_description, lon, lat,
    count(*) OVER (PARTITION BY retrieved_at, location_id) AS source_rows
FROM fetched_locations
WHERE location_id IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY retrieved_at, location_id ORDER BY lon, lat, location_name, location_description, address
) = 1
