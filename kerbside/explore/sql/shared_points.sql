-- uses: unique_locations
SELECT location_id, lon, lat, count(*) OVER same_point AS sites, min(location_id) OVER same_point AS first_id
FROM unique_locations
WINDOW same_point AS (PARTITION BY lon, lat)
QUALIFY sites > 1
