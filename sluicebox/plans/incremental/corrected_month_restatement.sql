WITH corrected AS (
    SELECT vendorid AS vendor_id, passenger_count, total_amount,
           make_timestamp(epoch_us(tpep_pickup_datetime)) AS pickup_ts,
           make_timestamp(epoch_us(tpep_dropoff_datetime)) AS dropoff_ts
    FROM landing_corrected
),
gold_before AS (
    SELECT * EXCLUDE (source_month, is_valid) FROM landed_checked WHERE is_valid
),
gold_after AS (
    SELECT * EXCLUDE (source_month, is_valid)
    FROM landed_checked WHERE is_valid AND source_month != '2023-03'
    UNION
    SELECT * FROM corrected
    WHERE coalesce(vendor_id IN (1, 2, 6, 7), true)
      AND passenger_count BETWEEN 1 AND 6
      AND total_amount > 0 AND total_amount <= 1000
      AND pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01'
      AND date_diff('second', pickup_ts, dropoff_ts) BETWEEN 1 AND 86400
)
SELECT *, 'added' AS change_kind FROM (FROM gold_after EXCEPT FROM gold_before)
UNION ALL
SELECT *, 'removed' FROM (FROM gold_before EXCEPT FROM gold_after)
