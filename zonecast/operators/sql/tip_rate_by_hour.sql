-- Mean tip share of fare on card trips by hour.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips, avg(tip_amount / fare_amount) AS mean_tip_rate
FROM cleaned WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY 1
