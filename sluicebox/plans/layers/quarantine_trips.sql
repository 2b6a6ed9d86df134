SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
       dq_failed_rules, source_file, ingestion_ts
FROM checked
WHERE NOT is_valid
