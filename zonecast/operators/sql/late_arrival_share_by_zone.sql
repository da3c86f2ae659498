-- Share of trips landing after their hour closed.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT PULocationID, count(*) AS n_rows, count(*) FILTER (WHERE epoch_us(ingested_at) > epoch_us(date_trunc('hour', tpep_pickup_datetime)) + (1 + 5 + 24) * CAST(3600000000 AS BIGINT)) AS n_late,
       count(*) FILTER (WHERE epoch_us(ingested_at) > epoch_us(date_trunc('hour', tpep_pickup_datetime)) + (1 + 5 + 24) * CAST(3600000000 AS BIGINT)) / count(*) AS late_share
FROM cleaned GROUP BY 1
