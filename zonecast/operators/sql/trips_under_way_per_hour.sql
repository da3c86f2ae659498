-- Trips under way per clock hour; the number is highest right after a pickup or at the start of the hour.
WITH trips AS (
    SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trip_records
    WHERE PULocationID BETWEEN 1 AND 263
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT IN ('nan', '-nan')
      AND trip_distance <= 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', '-nan')
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 6 HOUR
),
hours AS (
    SELECT h FROM generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR) t(h)
),
parts AS (
    SELECT h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
    FROM hours JOIN trips ON a < h + INTERVAL 1 HOUR AND b > h
),
starts AS (SELECT DISTINCT h, a AS at FROM parts),
under_way AS (
    SELECT s.h, s.at, count(*) AS n FROM starts s JOIN parts p ON p.h = s.h AND p.a <= s.at AND p.b > s.at GROUP BY 1, 2
)
SELECT h AS hour_start, max(n) AS peak,
       (SELECT sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 FROM parts WHERE parts.h = under_way.h) AS mean_under_way
FROM under_way GROUP BY h
