-- uses: site_pairs
WITH plain AS (
    SELECT *,
        [
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _''', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN [location_name, other_name]
        ] AS names
    FROM site_pairs
    WHERE location_type = other_type AND location_type != 'mrt_station_exit' AND location_id < other_id AND m <= 100
),
-- levenshtein counts bytes, so each pair's characters are first mapped to single-byte ones.
lettered AS (SELECT *, list_distinct(string_split(names[1] || names[2], '')) AS letters FROM plain),
narrowed AS (
    SELECT *,
        [
            translate(name, array_to_string(letters, ''),
                array_to_string([chr(i::INT + 1) FOR i IN range(len(letters))], ''))
            FOR name IN names
        ] AS narrow
    FROM lettered
)
SELECT location_id AS location_id_a, other_id AS location_id_b, location_type, location_name AS name_a,
    other_name AS name_b, levenshtein(narrow[1], narrow[2])::INT AS name_edits, m AS distance_m
FROM narrowed
WHERE name_edits <= 2
