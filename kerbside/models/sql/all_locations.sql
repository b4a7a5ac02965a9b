-- uses: fetched_locations
SELECT * EXCLUDE (retrieved_at, is_newest) FROM fetched_locations WHERE is_newest
