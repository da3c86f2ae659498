-- Store after merging fresh hourly demand (run_at 2024-02-21 00:00 UTC).
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
),
hourly AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
           count(*) AS pickup_count, avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance
    FROM cleaned GROUP BY 1, 2
),
compacted AS (
    SELECT PULocationID, pickup_hour, pickup_count, avg_fare, avg_distance, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY PULocationID, pickup_hour
                                       ORDER BY updated_at DESC) AS rn
          FROM demand_store)
    WHERE rn = 1
)
SELECT PULocationID, pickup_hour, pickup_count, avg_fare, avg_distance,
       TIMESTAMPTZ '2024-02-21 00:00:00+00' AS updated_at
FROM hourly
UNION ALL
SELECT s.* FROM compacted s
WHERE NOT EXISTS (SELECT 1 FROM hourly h WHERE h.PULocationID = s.PULocationID
                                           AND h.pickup_hour = s.pickup_hour)
