-- uses: positions, point_districts
SELECT timestamp_sgt, district_id FROM positions LEFT JOIN point_districts USING (lon, lat)
