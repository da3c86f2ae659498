-- Trip minutes per pickup zone.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT PULocationID, count(*) AS n_trips, avg(m) AS mean_minutes, quantile_cont(m, 0.5) AS median_minutes
FROM (SELECT PULocationID, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS m
      FROM cleaned WHERE tpep_dropoff_datetime > tpep_pickup_datetime
        AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 6 HOUR)
GROUP BY 1
