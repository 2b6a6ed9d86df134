WITH first_loads AS (
    SELECT pickup_month, min(ingestion_ts) AS loaded
    FROM valid
    GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, pickup_month
)
SELECT pickup_month, days_after,
       count(*) FILTER (loaded < pickup_month + INTERVAL 1 MONTH + to_days(days_after))
           AS trips_loaded,
       count(*) AS trips_trusted, 1e2 * trips_loaded / trips_trusted AS loaded_pct
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30]) AS days_after FROM first_loads)
GROUP BY pickup_month, days_after
