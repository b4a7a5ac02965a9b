-- uses: snapshots
SELECT *, median(abs(taxis - usual_taxis)) OVER (PARTITION BY hour(timestamp_sgt)) AS usual_deviation,
    if(taxis > usual_taxis, 'surge', 'dip') AS direction
FROM (SELECT *, median(taxis) OVER (PARTITION BY hour(timestamp_sgt)) AS usual_taxis FROM snapshots)
QUALIFY abs(taxis - usual_taxis) > greatest(5 * usual_deviation, usual_taxis / 4)
