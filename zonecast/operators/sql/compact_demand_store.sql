-- Latest version per store key.
WITH compacted AS (
    SELECT PULocationID, pickup_hour, pickup_count, avg_fare, avg_distance, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY PULocationID, pickup_hour
                                       ORDER BY updated_at DESC) AS rn
          FROM demand_store)
    WHERE rn = 1
)
SELECT * FROM compacted
