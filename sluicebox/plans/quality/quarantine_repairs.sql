WITH repaired AS (
    SELECT vendor_id, passenger_count, total_amount, c.dropoff_ts AS pickup_ts,
           c.pickup_ts AS dropoff_ts, source_file, ingestion_ts, 'swap_times' AS repair,
           dq_failed_rules
    FROM checked c
    WHERE c.dropoff_ts < c.pickup_ts
    UNION ALL
    SELECT vendor_id, passenger_count, round(fare_amount + extra_amount + tip_amount, 2),
           pickup_ts, dropoff_ts, source_file, ingestion_ts, 'add_up_total', dq_failed_rules
    FROM checked
    WHERE total_amount IS NULL OR total_amount > 1000
)
SELECT *
FROM repaired
WHERE coalesce(vendor_id IN (1, 2, 6, 7), true)
  AND passenger_count BETWEEN 1 AND 6
  AND total_amount > 0 AND total_amount <= 1000
  AND pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01'
  AND date_diff('second', pickup_ts, dropoff_ts) BETWEEN 1 AND 86400
