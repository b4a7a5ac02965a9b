-- uses: current_spots
WITH RECURSIVE near AS (
    SELECT [a.lon, a.lat] AS spot, [b.lon, b.lat] AS other, b.taxis
    FROM current_spots a, current_spots b
    WHERE metres(a, b) <= 200
),
cores AS (
    SELECT spot FROM near GROUP BY spot HAVING sum(taxis) >= greatest(4, (SELECT sum(taxis) FROM current_spots) / 500)
),
-- Labels spread from core points only, but reach border points too.
reached AS (
    SELECT spot, spot AS label FROM cores
    UNION
    SELECT other, label FROM reached JOIN cores USING (spot) JOIN near USING (spot)
),
labels AS (SELECT spot, min(label) AS label, bool_or(label = spot) AS is_core FROM reached GROUP BY spot)
SELECT lon, lat, taxis, CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END AS role,
    label[1] AS cluster_lon, label[2] AS cluster_lat
FROM current_spots LEFT JOIN labels ON spot = [lon, lat]
