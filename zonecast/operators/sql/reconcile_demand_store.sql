-- Store keys in the first January days whose counts differ from the feed.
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
SELECT coalesce(s.PULocationID, f.PULocationID) AS PULocationID,
       coalesce(s.pickup_hour, f.pickup_hour) AS pickup_hour,
       s.pickup_count AS store_count, f.pickup_count AS fresh_count,
       CASE WHEN s.pickup_count IS NULL THEN 'missing_in_store'
            WHEN f.pickup_count IS NULL THEN 'missing_in_fresh' ELSE 'changed' END AS status
FROM (SELECT * FROM compacted WHERE pickup_hour >= TIMESTAMP '2024-01-01' AND pickup_hour < TIMESTAMP '2024-01-04') s
FULL OUTER JOIN (SELECT * FROM hourly WHERE pickup_hour >= TIMESTAMP '2024-01-01' AND pickup_hour < TIMESTAMP '2024-01-04') f
  ON s.PULocationID = f.PULocationID AND s.pickup_hour = f.pickup_hour
WHERE s.pickup_count IS DISTINCT FROM f.pickup_count
