-- uses: located_positions, snapshots
SELECT timestamp_sgt, district_id, district_name, region_name, coalesce(found, 0) AS taxis,
    100 * coalesce(found, 0) / fleet AS pct_of_fleet
FROM (SELECT timestamp_sgt, taxis AS fleet, districts.* FROM snapshots, districts)
LEFT JOIN (SELECT *, count(*) AS found FROM located_positions GROUP BY ALL) USING (timestamp_sgt, district_id)
