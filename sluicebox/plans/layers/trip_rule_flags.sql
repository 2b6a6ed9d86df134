SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, source_file, ingestion_ts,
       seconds AS trip_duration_sec,
       passes[1] AS pass__pickup_not_null,
       passes[2] AS pass__dropoff_not_null,
       passes[3] AS pass__total_amount_not_null,
       passes[4] AS pass__passenger_count_not_null,
       passes[5] AS pass__total_amount_positive,
       passes[6] AS pass__total_amount_within_cap,
       passes[7] AS pass__passenger_count_in_range,
       passes[8] AS pass__dropoff_after_pickup,
       passes[9] AS pass__trip_duration_within_24h,
       passes[10] AS pass__pickup_within_period,
       passes[11] AS pass__vendor_id_valid,
       dq_failed_rules, is_valid
FROM checked
