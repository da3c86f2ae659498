-- Raw trips of at most 100 miles.
SELECT * FROM trip_records WHERE trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
