-- uses: hawker_centres, mrt_station_exits, tourist_attractions
SELECT 'hawker_centres' AS model, name AS place_name, lon, lat FROM hawker_centres
UNION ALL SELECT 'mrt_station_exits', station_name, lon, lat FROM mrt_station_exits
UNION ALL SELECT 'tourist_attractions', page_title, lon, lat FROM tourist_attractions
