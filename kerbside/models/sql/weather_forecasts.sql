WITH items AS (SELECT unnest(json_extract(try_cast(data AS JSON), '$.items[*]')) AS item FROM raw_weather_forecasts),
entries AS (
    SELECT unnest(json_extract(item, '$.forecasts[*]')) AS entry,
        [
            try_cast(regexp_replace(written, '(T[0-9:.]+)(Z|[+-][0-9:]+)$', '\1') AS TIMESTAMP)
            FOR written IN item ->> ['$.valid_period.start', '$.valid_period.end', '$.update_timestamp']
        ] AS times
    FROM items
),
read AS (
    SELECT entry ->> 'area' AS area, times[1] AS valid_from, times[2] AS valid_to, times[3] AS issued_at,
        entry ->> 'forecast' AS forecast
    FROM entries
)
SELECT * FROM read
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area, valid_from ORDER BY issued_at DESC, valid_to DESC, forecast) = 1
