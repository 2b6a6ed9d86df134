SELECT vendor_id, total_amount, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY vendor_id))::BIGINT AS vendor_rows
FROM bronze
WHERE isfinite(total_amount)
GROUP BY vendor_id, total_amount
QUALIFY 100 * estimated_rows >= vendor_rows
