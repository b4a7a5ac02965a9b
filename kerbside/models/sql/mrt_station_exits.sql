-- uses: place_features
SELECT cells['STATION_NA'] AS station_name, cells['EXIT_CODE'] AS exit_code, lon, lat, html AS raw_description_html
FROM place_features
WHERE source = 'raw_mrt_station_exits' AND is_newest
