SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
       count(*) AS released_rows, min(ingestion_ts) AS first_ingestion_ts
FROM checked
WHERE NOT is_valid
  AND coalesce(vendor_id IN (1, 2, 6, 7), true)
  AND passenger_count BETWEEN 0 AND 9
  AND total_amount > 0 AND total_amount <= 5000
  AND pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01'
  AND seconds BETWEEN 1 AND 72 * 3600
GROUP BY ALL
