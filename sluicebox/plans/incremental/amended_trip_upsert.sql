SELECT vendor_id, pickup_ts, dropoff_ts, pickup_zone_id, dropoff_zone_id,
       total_amount, passenger_count, ingestion_ts,
       min(ingestion_ts) OVER trip AS first_ingestion_ts
FROM valid
WINDOW trip AS (PARTITION BY vendor_id, pickup_ts, dropoff_ts, pickup_zone_id, dropoff_zone_id)
QUALIFY 1 = row_number() OVER (
    trip ORDER BY ingestion_ts DESC, total_amount DESC, passenger_count DESC)
