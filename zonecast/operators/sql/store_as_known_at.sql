-- The store's count of the hour a week before each forecast hour, in the version current when the forecast was issued.
WITH asked AS (
    SELECT PULocationID, pickup_hour - INTERVAL 7 DAY AS pickup_hour, issued_at FROM demand_forecasts
)
SELECT a.PULocationID, a.pickup_hour, a.issued_at, s.pickup_count AS known_count, s.updated_at AS known_since
FROM asked a ASOF LEFT JOIN demand_store s
  ON a.PULocationID = s.PULocationID AND a.pickup_hour = s.pickup_hour AND a.issued_at >= s.updated_at
