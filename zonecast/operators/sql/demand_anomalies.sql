-- Zone-hours over three deviations from their trailing history.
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
)
SELECT PULocationID, pickup_hour, pickup_count, trailing_mean, trailing_std,
       (pickup_count - trailing_mean) / trailing_std AS z_score
FROM (
  SELECT *, count(pickup_count) OVER w AS k, avg(pickup_count) OVER w AS trailing_mean,
         stddev_samp(pickup_count) OVER w AS trailing_std
  FROM hourly WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
) WHERE k >= 8 AND trailing_std > 0 AND abs(pickup_count - trailing_mean) > 3 * trailing_std
