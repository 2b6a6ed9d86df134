WITH sides AS (
    SELECT vendor_id, pickup_month, total_amount, 1 AS is_new FROM silver
    UNION ALL
    SELECT vendor_id, pickup_month + INTERVAL 1 MONTH, total_amount, 0 FROM silver
),
curves AS (
    SELECT vendor_id, pickup_month,
           (sum(is_new) OVER whole)::BIGINT AS trips_current,
           (sum(1 - is_new) OVER whole)::BIGINT AS trips_previous,
           sum(is_new) OVER (whole ORDER BY total_amount) AS new_so_far,
           sum(1 - is_new) OVER (whole ORDER BY total_amount) AS old_so_far
    FROM sides
    WINDOW whole AS (PARTITION BY vendor_id, pickup_month)
)
SELECT vendor_id, pickup_month, trips_current, trips_previous,
       max(abs(new_so_far / trips_current - old_so_far / trips_previous)) AS max_share_gap
FROM curves
WHERE trips_current > 0 AND trips_previous > 0
GROUP BY ALL
