-- Span, missing hours and gaps per zone.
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
steps AS (
    SELECT *, (epoch(pickup_hour) - epoch(lag(pickup_hour) OVER (PARTITION BY PULocationID ORDER BY pickup_hour))) / 3600 AS step
    FROM hourly
)
SELECT PULocationID, count(*) AS n_hours, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
       CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS n_missing,
       count(*) FILTER (WHERE step > 1) AS n_gaps,
       CAST(coalesce(max(step - 1), 0) AS BIGINT) AS longest_gap_hours
FROM steps GROUP BY 1
