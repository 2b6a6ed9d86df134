SELECT * FROM silver
ORDER BY pickup_ts, vendor_id NULLS FIRST, passenger_count, total_amount, dropoff_ts
LIMIT 5
