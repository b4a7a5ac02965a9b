-- uses: taxi_availability_by_district
SELECT district_id, timestamp_sgt, lag(timestamp_sgt) OVER in_order AS previous_time,
    lag(taxis) OVER in_order AS previous_taxis, taxis
FROM taxi_availability_by_district
WINDOW in_order AS (PARTITION BY district_id ORDER BY timestamp_sgt)
QUALIFY epoch(timestamp_sgt - previous_time) <= 300 AND previous_taxis >= 5 AND taxis < previous_taxis / 2
