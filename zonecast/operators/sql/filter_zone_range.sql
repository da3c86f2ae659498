-- Raw trips with a valid pickup zone.
SELECT * FROM trip_records WHERE PULocationID BETWEEN 1 AND 263
