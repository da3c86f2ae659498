-- Rejected raw trips with the sorted names of the rules they break.
WITH rules AS (
    SELECT *,
           coalesce(PULocationID BETWEEN 1 AND 263, false) AS ok_zone,
           coalesce(fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan'), false) AS ok_fare,
           coalesce(trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan'), false) AS ok_distance,
           coalesce(tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
                    AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00', false) AS ok_time
    FROM trip_records
)
SELECT tpep_pickup_datetime, PULocationID, fare_amount, trip_distance, ingested_at,
       list_filter([CASE WHEN NOT ok_distance THEN 'distance' END,
                    CASE WHEN NOT ok_fare THEN 'fare' END,
                    CASE WHEN NOT ok_time THEN 'time' END,
                    CASE WHEN NOT ok_zone THEN 'zone' END], lambda x: x IS NOT NULL) AS reasons
FROM rules
WHERE NOT (ok_zone AND ok_fare AND ok_distance AND ok_time)
