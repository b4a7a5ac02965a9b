-- uses: fetched_sites, reloads
WITH sites AS (SELECT * FROM fetched_sites JOIN reloads USING (location_type, reload_time))
SELECT coalesce(n.reload_time, o.next_reload) AS reload_time, coalesce(n.location_id, o.location_id) AS location_id,
    coalesce(n.location_type, o.location_type) AS location_type,
    CASE
        WHEN o.location_id IS NULL THEN 'added'
        WHEN n.location_id IS NULL THEN 'removed'
        WHEN o.lon != n.lon OR o.lat != n.lat THEN 'moved'
        WHEN o.location_name IS DISTINCT FROM n.location_name OR o.address IS DISTINCT FROM n.address
            OR o.location_description IS DISTINCT FROM n.location_description THEN 'edited'
    END AS change_type,
    if(change_type = 'moved', metres(o, n), NULL) AS moved_m
FROM (SELECT * FROM sites WHERE next_reload IS NOT NULL) o
FULL JOIN (SELECT * FROM sites WHERE previous_reload IS NOT NULL) n
    ON o.location_id = n.location_id AND o.next_reload = n.reload_time
WHERE change_type IS NOT NULL
