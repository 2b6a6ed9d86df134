SELECT DISTINCT r.vendor_id, r.pickup_ts, r.dropoff_ts, c.total_amount AS refund_amount,
       c.ingestion_ts AS charge_ingestion_ts, r.ingestion_ts AS refund_ingestion_ts
FROM bronze r
JOIN bronze c
  ON c.vendor_id IS NOT DISTINCT FROM r.vendor_id AND c.total_amount = -r.total_amount
 AND c.pickup_ts = r.pickup_ts AND c.dropoff_ts = r.dropoff_ts
WHERE r.total_amount < 0
  AND c.ingestion_ts BETWEEN r.ingestion_ts - INTERVAL 30 DAY AND r.ingestion_ts + INTERVAL 30 DAY
