-- Cleaned trips with no positive duration or above 80 mph.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT PULocationID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, duration_s,
       CASE WHEN reason = 'no_duration' THEN NULL ELSE speed END AS speed_mph, reason
FROM (
  SELECT *, trip_distance / (duration_s / 3600.0) AS speed,
         CASE WHEN tpep_dropoff_datetime IS NULL OR duration_s <= 0 THEN 'no_duration'
              WHEN trip_distance / (duration_s / 3600.0) > 80 THEN 'too_fast' END AS reason
  FROM (SELECT *, CAST(floor((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000) AS BIGINT) AS duration_s FROM cleaned)
) WHERE reason IS NOT NULL
