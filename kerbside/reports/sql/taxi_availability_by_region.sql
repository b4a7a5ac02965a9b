-- uses: taxi_availability_by_district, unique_locations, point_districts
WITH supply AS (
    SELECT timestamp_sgt, region_name, sum(taxis)::BIGINT AS taxis
    FROM taxi_availability_by_district
    GROUP BY timestamp_sgt, ROLLUP (region_name)
),
site_counts AS (
    SELECT region_name AS region, count(*) AS site_count
    FROM unique_locations JOIN point_districts USING (lon, lat) JOIN districts USING (district_id)
    GROUP BY ROLLUP (region_name)
)
SELECT timestamp_sgt::DATE AS snapshot_date, region_name, avg(taxis) AS avg_taxis, min(taxis) AS min_taxis,
    max(taxis) AS peak_taxis, first(timestamp_sgt ORDER BY taxis DESC, timestamp_sgt) AS peak_time,
    coalesce(max(site_count), 0) AS sites, avg_taxis / nullif(sites, 0) AS taxis_per_site
FROM supply LEFT JOIN site_counts ON region IS NOT DISTINCT FROM region_name
GROUP BY 1, 2
