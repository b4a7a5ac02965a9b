-- uses: place_features
SELECT source, lon, lat, count(*) AS features, min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen
FROM place_features
GROUP BY ALL
