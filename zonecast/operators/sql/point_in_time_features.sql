-- Clock-hour lags and trailing means over the trips that had landed when each hour began.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
),
counted AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*) AS pickup_count
    FROM cleaned GROUP BY 1, 2
),
seen AS (
    SELECT h.PULocationID, h.pickup_hour, h.pickup_count,
           date_diff('hour', TIMESTAMP '2024-01-01 00:00:00', h.pickup_hour) AS age,
           date_diff('hour', date_trunc('hour', t.tpep_pickup_datetime), h.pickup_hour) AS back
    FROM counted h LEFT JOIN cleaned t
      ON t.PULocationID = h.PULocationID
     AND t.tpep_pickup_datetime >= h.pickup_hour - INTERVAL 24 HOUR AND t.tpep_pickup_datetime < h.pickup_hour
     AND epoch_us(t.ingested_at) <= epoch_us(h.pickup_hour) + 5 * CAST(3600000000 AS BIGINT)
)
SELECT PULocationID, pickup_hour, pickup_count,
       CASE WHEN age >= 1 THEN CAST(count(*) FILTER (back = 1) AS DOUBLE) END AS lag_1h,
       CASE WHEN age >= 2 THEN CAST(count(*) FILTER (back = 2) AS DOUBLE) END AS lag_2h,
       CASE WHEN age >= 24 THEN CAST(count(*) FILTER (back = 24) AS DOUBLE) END AS lag_24h,
       CASE WHEN age > 0 THEN count(*) FILTER (back <= 3) / least(age, 3) END AS rolling_3h_mean,
       CASE WHEN age > 0 THEN count(*) FILTER (back <= 24) / least(age, 24) END AS rolling_24h_mean
FROM seen GROUP BY PULocationID, pickup_hour, pickup_count, age
