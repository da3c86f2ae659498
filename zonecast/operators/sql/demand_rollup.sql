-- Daily trips at zone, borough and city level.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
),
zones AS (
    SELECT CAST(LocationID AS INTEGER) AS PULocationID,
           coalesce(lower(trim(Borough)), 'unknown') AS borough,
           lower(trim(service_zone)) AS service_zone_norm
    FROM taxi_zones
),
daily AS (
    SELECT coalesce(z.borough, 'unknown') AS borough, c.PULocationID,
           CAST(c.tpep_pickup_datetime AS DATE) AS pickup_date
    FROM cleaned c LEFT JOIN zones z USING (PULocationID)
)
SELECT 'zone' AS level, borough, PULocationID, pickup_date, count(*) AS n_trips FROM daily GROUP BY 2, 3, 4
UNION ALL SELECT 'borough', borough, NULL, pickup_date, count(*) FROM daily GROUP BY 2, 4
UNION ALL SELECT 'city', NULL, NULL, pickup_date, count(*) FROM daily GROUP BY 4
