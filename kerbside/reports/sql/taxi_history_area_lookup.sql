-- uses: taxi_availability
SELECT * FROM taxi_availability
WHERE lon BETWEEN 103.82 AND 103.87 AND lat BETWEEN 1.28 AND 1.32
    AND timestamp_sgt::DATE = (SELECT max(timestamp_sgt)::DATE FROM taxi_availability)
