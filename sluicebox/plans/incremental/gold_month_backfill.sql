WITH known AS (
    SELECT pickup_month, total_amount, min(ingestion_ts) < TIMESTAMP '2023-04-01' AS early
    FROM valid
    GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, pickup_month
)
SELECT pickup_month, count(*) FILTER (early) AS trips_before, count(*) AS trips_after,
       round(sum(total_amount), 2) AS revenue_after
FROM known
WHERE early OR month(pickup_month) IN (2, 3)
GROUP BY pickup_month
