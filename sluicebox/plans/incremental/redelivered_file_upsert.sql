SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, source_file, ingestion_ts
FROM bronze
QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY source_file)
