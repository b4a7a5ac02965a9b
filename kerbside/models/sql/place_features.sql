-- uses: raw_features
-- Every place feature of every fetch. cells maps each header of its HTML table to the first value.
WITH cut AS (
    SELECT *,
        regexp_extract_all(html, '<th>([^<]+)</th>[[:space:]]*<td>([^<]+)</td>', 1) AS headers,
        regexp_extract_all(html, '<th>([^<]+)</th>[[:space:]]*<td>([^<]+)</td>', 2) AS contents,
        try_cast(feature ->> '$.properties.NUMBER_OF_COOKED_FOOD_STALLS' AS DOUBLE) AS written_stalls
    FROM raw_features
    WHERE source != 'raw_taxi_availability'
)
SELECT *,
    feature -> '$.properties' AS properties,
    map_from_entries([(h, contents[list_position(headers, h)]) FOR h IN list_distinct(headers)]) AS cells,
    if(written_stalls = floor(written_stalls), try_cast(written_stalls AS BIGINT), NULL) AS stalls
FROM cut
