-- uses: fetched_sites
SELECT * EXCLUDE (reload_time, is_newest) FROM fetched_sites WHERE is_newest
