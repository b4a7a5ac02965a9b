-- uses: place_features
SELECT cells['URL_PATH'] AS url_path, cells['ADDRESS'] AS address, cells['PAGETITLE'] AS page_title,
    cells['IMAGE_PATH'] AS image_path, cells['PHOTOCREDITS'] AS photo_credits, cells['OVERVIEW'] AS overview,
    cells['EXTERNAL_LINK'] AS external_link, cells['OPENING_HOURS'] AS opening_hours,
    lon, lat, html AS raw_description_html
FROM place_features
WHERE source = 'raw_tourist_attractions' AND is_newest
