-- Landing delay distribution per pickup date.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_rows,
       quantile_cont(d, 0.5) AS median_delay_min, quantile_cont(d, 0.99) AS p99_delay_min,
       max(d) AS max_delay_min, avg(CASE WHEN d > 1440 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT *, (epoch_us(ingested_at) - (epoch_us(tpep_pickup_datetime) + 5 * CAST(3600000000 AS BIGINT))) / 60000000.0 AS d FROM cleaned) GROUP BY 1
