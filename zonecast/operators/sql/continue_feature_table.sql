-- The feature table with the store's demand before the month as history.
WITH cleaned AS (
    SELECT * FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
),
hourly AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
           count(*) AS pickup_count, avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance
    FROM cleaned GROUP BY 1, 2
),
history AS (
    SELECT PULocationID, pickup_hour, pickup_count, avg_fare, avg_distance FROM (
        SELECT *, row_number() OVER (PARTITION BY PULocationID, pickup_hour ORDER BY updated_at DESC) AS version
        FROM demand_store WHERE pickup_hour < TIMESTAMP '2024-01-01 00:00:00')
    WHERE version = 1
),
series AS (
    SELECT *, true AS is_new FROM hourly
    UNION ALL
    SELECT PULocationID, pickup_hour, pickup_count,
           CASE WHEN isnan(avg_fare) THEN NULL ELSE avg_fare END,
           CASE WHEN isnan(avg_distance) THEN NULL ELSE avg_distance END, false FROM history
),
feat_all AS (
    SELECT *, row_number() OVER w AS place,
           CAST(lag(pickup_count, 1) OVER w AS DOUBLE) AS lag_1h,
           CAST(lag(pickup_count, 2) OVER w AS DOUBLE) AS lag_2h,
           CAST(lag(pickup_count, 24) OVER w AS DOUBLE) AS lag_24h,
           avg(pickup_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3h_mean,
           avg(pickup_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_24h_mean,
           avg(avg_fare) OVER (PARTITION BY PULocationID) AS zone_avg_fare,
           avg(avg_distance) OVER (PARTITION BY PULocationID) AS zone_avg_distance,
           avg(pickup_count) OVER (PARTITION BY PULocationID) AS zone_avg_demand
    FROM series WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_hour)
)
SELECT PULocationID, pickup_hour, pickup_count, avg_fare, avg_distance,
       CAST(hour(pickup_hour) AS INTEGER) AS hour,
       CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(pickup_hour) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
       CAST(day(pickup_hour) AS INTEGER) AS day_of_month,
       lag_1h, lag_2h, lag_24h, rolling_3h_mean, rolling_24h_mean, zone_avg_fare, zone_avg_distance, zone_avg_demand
FROM feat_all WHERE is_new AND place > 24
