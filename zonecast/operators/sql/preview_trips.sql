-- First five raw trips in a fixed order.
SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime ASC NULLS LAST, PULocationID ASC NULLS LAST,
                                        fare_amount ASC NULLS LAST, trip_distance ASC NULLS LAST) AS INTEGER) AS row_num,
       tpep_pickup_datetime, PULocationID, fare_amount, trip_distance
FROM trip_records
ORDER BY row_num LIMIT 5
