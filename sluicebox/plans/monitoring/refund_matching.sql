WITH refunds AS (
    SELECT vendor_id, pickup_ts, dropoff_ts, -total_amount AS refund_amount, count(*) AS refund_rows
    FROM bronze
    WHERE total_amount < 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, count(c.total_amount) AS charge_rows,
       coalesce(bool_or(c.is_valid), false) AS charge_trusted
FROM refunds r
LEFT JOIN checked c
  ON c.vendor_id IS NOT DISTINCT FROM r.vendor_id AND c.total_amount = r.refund_amount
 AND c.pickup_ts = r.pickup_ts AND c.dropoff_ts = r.dropoff_ts
GROUP BY ALL
