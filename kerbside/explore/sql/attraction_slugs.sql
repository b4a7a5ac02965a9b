-- uses: tourist_attractions
SELECT page_title, translate(page_title, ' ''', '_') AS slug FROM tourist_attractions
