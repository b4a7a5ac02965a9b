-- uses: place_features
SELECT *,
    row_number() OVER in_order AS reload_number,
    lag(reload_time) OVER in_order AS previous_reload,
    lead(reload_time) OVER in_order AS next_reload
FROM (SELECT DISTINCT source[5:-2] AS location_type, retrieved_at AS reload_time FROM place_features)
WHERE reload_time IS NOT NULL
WINDOW in_order AS (PARTITION BY location_type ORDER BY reload_time)
