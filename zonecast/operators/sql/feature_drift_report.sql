-- Train vs test shift of each model feature.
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
feat_all AS (
    SELECT PULocationID, pickup_hour, pickup_count, avg_fare, avg_distance,
           CAST(hour(pickup_hour) AS INTEGER) AS hour,
           CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
           CAST(CASE WHEN isodow(pickup_hour) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
           CAST(day(pickup_hour) AS INTEGER) AS day_of_month,
           CAST(lag(pickup_count, 1) OVER w AS DOUBLE) AS lag_1h,
           CAST(lag(pickup_count, 2) OVER w AS DOUBLE) AS lag_2h,
           CAST(lag(pickup_count, 24) OVER w AS DOUBLE) AS lag_24h,
           avg(pickup_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3h_mean,
           avg(pickup_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_24h_mean,
           avg(avg_fare) OVER (PARTITION BY PULocationID) AS zone_avg_fare,
           avg(avg_distance) OVER (PARTITION BY PULocationID) AS zone_avg_distance,
           avg(pickup_count) OVER (PARTITION BY PULocationID) AS zone_avg_demand
    FROM hourly
    WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_hour)
),
features AS (
    SELECT * FROM feat_all
    WHERE lag_1h IS NOT NULL AND lag_2h IS NOT NULL AND lag_24h IS NOT NULL
      AND rolling_3h_mean IS NOT NULL AND rolling_24h_mean IS NOT NULL
      AND avg_fare IS NOT NULL AND avg_distance IS NOT NULL
      AND zone_avg_fare IS NOT NULL AND zone_avg_distance IS NOT NULL
      AND zone_avg_demand IS NOT NULL
),
hour_list AS (
    SELECT count(*) AS n, list(pickup_hour ORDER BY pickup_hour) AS hs
    FROM (SELECT DISTINCT pickup_hour FROM features)
),
cutoffs AS (
    SELECT CAST(n AS BIGINT) AS n_hours,
           hs[CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT) + 1] AS train_end,
           hs[CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT) + 1] AS val_end
    FROM hour_list
),
labelled AS (
    SELECT f.*,
           CASE WHEN f.pickup_hour < c.train_end THEN 'train'
                WHEN f.pickup_hour < c.val_end THEN 'val' ELSE 'test' END AS split
    FROM features f, cutoffs c
)
SELECT feature, train_mean, test_mean, train_std,
       CASE WHEN train_std IS NOT NULL AND train_std <> 0 THEN (test_mean - train_mean) / train_std END AS std_diff
FROM (
SELECT 'lag_1h' AS feature, avg(CASE WHEN split = 'train' THEN CAST(lag_1h AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(lag_1h AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(lag_1h AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'lag_2h' AS feature, avg(CASE WHEN split = 'train' THEN CAST(lag_2h AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(lag_2h AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(lag_2h AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'lag_24h' AS feature, avg(CASE WHEN split = 'train' THEN CAST(lag_24h AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(lag_24h AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(lag_24h AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'rolling_3h_mean' AS feature, avg(CASE WHEN split = 'train' THEN CAST(rolling_3h_mean AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(rolling_3h_mean AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(rolling_3h_mean AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'rolling_24h_mean' AS feature, avg(CASE WHEN split = 'train' THEN CAST(rolling_24h_mean AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(rolling_24h_mean AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(rolling_24h_mean AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'hour' AS feature, avg(CASE WHEN split = 'train' THEN CAST(hour AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(hour AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(hour AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'day_of_week' AS feature, avg(CASE WHEN split = 'train' THEN CAST(day_of_week AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(day_of_week AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(day_of_week AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'is_weekend' AS feature, avg(CASE WHEN split = 'train' THEN CAST(is_weekend AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(is_weekend AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(is_weekend AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'day_of_month' AS feature, avg(CASE WHEN split = 'train' THEN CAST(day_of_month AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(day_of_month AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(day_of_month AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'zone_avg_fare' AS feature, avg(CASE WHEN split = 'train' THEN CAST(zone_avg_fare AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(zone_avg_fare AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(zone_avg_fare AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'zone_avg_distance' AS feature, avg(CASE WHEN split = 'train' THEN CAST(zone_avg_distance AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(zone_avg_distance AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(zone_avg_distance AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'zone_avg_demand' AS feature, avg(CASE WHEN split = 'train' THEN CAST(zone_avg_demand AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(zone_avg_demand AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(zone_avg_demand AS DOUBLE) END) AS train_std FROM labelled
UNION ALL
SELECT 'pickup_count' AS feature, avg(CASE WHEN split = 'train' THEN CAST(pickup_count AS DOUBLE) END) AS train_mean, avg(CASE WHEN split = 'test' THEN CAST(pickup_count AS DOUBLE) END) AS test_mean, stddev_samp(CASE WHEN split = 'train' THEN CAST(pickup_count AS DOUBLE) END) AS train_std FROM labelled
)
