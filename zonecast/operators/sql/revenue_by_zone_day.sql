-- Fares, tips and totals per pickup zone and date.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       sum(coalesce(fare_amount, 0)) AS fare_sum, sum(coalesce(tip_amount, 0)) AS tip_sum,
       sum(coalesce(total_amount, 0)) AS total_sum
FROM cleaned GROUP BY 1, 2
