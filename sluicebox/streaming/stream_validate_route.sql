SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, source_file, ingestion_ts,
       if(is_valid, 'accepted', 'quarantine') AS destination, dq_failed_rules
FROM checked
