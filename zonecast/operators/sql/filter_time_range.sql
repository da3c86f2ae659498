-- Raw trips picked up in January 2024.
SELECT * FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
