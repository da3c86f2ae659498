-- Pickups minus drop-offs per zone and hour.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT zone, hour_start, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
       CAST(sum(p) - sum(d) AS BIGINT) AS net
FROM (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS p, 0 AS d FROM cleaned
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM cleaned
  WHERE DOLocationID BETWEEN 1 AND 263
    AND tpep_dropoff_datetime >= TIMESTAMP '2024-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2024-02-01'
) GROUP BY 1, 2
