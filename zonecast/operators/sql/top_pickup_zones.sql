-- The ten busiest pickup zones with their names.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT CAST(row_number() OVER (ORDER BY t.n_trips DESC, t.PULocationID) AS INTEGER) AS rank,
       t.PULocationID, trim(nfc_normalize(z.Zone)) AS zone_name, t.n_trips
FROM (SELECT PULocationID, count(*) AS n_trips FROM cleaned GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10) t
LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
