-- Clock-hour lags and trailing means on the zero-filled grid.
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
grid AS (
    SELECT z.PULocationID, g.pickup_hour,
           CAST(coalesce(h.pickup_count, 0) AS BIGINT) AS pickup_count, h.avg_fare, h.avg_distance
    FROM (SELECT DISTINCT PULocationID FROM hourly) z
    CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR)) AS pickup_hour) g
    LEFT JOIN hourly h ON h.PULocationID = z.PULocationID AND h.pickup_hour = g.pickup_hour
)
SELECT PULocationID, pickup_hour, pickup_count,
       CAST(lag(pickup_count, 1) OVER w AS DOUBLE) AS lag_1h,
       CAST(lag(pickup_count, 2) OVER w AS DOUBLE) AS lag_2h,
       CAST(lag(pickup_count, 24) OVER w AS DOUBLE) AS lag_24h,
       avg(pickup_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3h_mean,
       avg(pickup_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_24h_mean
FROM grid WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_hour)
