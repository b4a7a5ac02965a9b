-- uses: taxi_documents
WITH flat AS (
    SELECT dataset_id, retrieved_at, created_at, timestamp_sgt, unnest(elements) AS element FROM taxi_documents
),
read AS (SELECT *, try_cast(element ->> 0 AS DOUBLE) AS x, try_cast(element ->> 1 AS DOUBLE) AS y FROM flat)
SELECT dataset_id, retrieved_at, created_at, timestamp_sgt,
    if(isfinite(x) AND isfinite(y), x, NULL) AS lon,
    if(isfinite(x) AND isfinite(y), y, NULL) AS lat,
    lon BETWEEN 103.59 AND 104.07 AND lat BETWEEN 1.13 AND 1.47 AS in_singapore
FROM read
