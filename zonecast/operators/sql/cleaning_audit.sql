-- Trips before and after cleaning, and removed.
WITH rules AS (
    SELECT *,
           coalesce(PULocationID BETWEEN 1 AND 263, false) AS ok_zone,
           coalesce(fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan'), false) AS ok_fare,
           coalesce(trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan'), false) AS ok_distance,
           coalesce(tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
                    AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00', false) AS ok_time
    FROM trip_records
)
SELECT count(*) AS n_before,
       count(*) FILTER (WHERE ok_zone AND ok_fare AND ok_distance AND ok_time) AS n_after,
       count(*) FILTER (WHERE NOT (ok_zone AND ok_fare AND ok_distance AND ok_time)) AS n_removed
FROM rules
