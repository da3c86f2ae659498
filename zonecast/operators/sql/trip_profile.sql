-- Row count and pickup range of the raw feed.
SELECT count(*) AS n_rows, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup FROM trip_records
