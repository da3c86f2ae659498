-- Raw trips with a non-negative fare.
SELECT * FROM trip_records WHERE fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
