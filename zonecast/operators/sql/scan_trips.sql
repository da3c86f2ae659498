-- All raw trips.
SELECT * FROM trip_records
