WITH RECURSIVE weighted AS (
    SELECT 0 AS step, vendor_id, pickup_hour, pickup_zone_id, count(*) AS row_count,
           count(*) FILTER (is_valid) AS valid_rows, 1::DOUBLE AS weight
    FROM checked
    WHERE pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01'
    GROUP BY vendor_id, pickup_hour, pickup_zone_id
    HAVING valid_rows > 0
    UNION ALL
    SELECT step + 1, vendor_id, pickup_hour, pickup_zone_id, row_count, valid_rows,
           weight * sum(row_count) OVER margin / sum(weight * valid_rows) OVER margin
    FROM weighted
    WHERE step < 30
    WINDOW margin AS (PARTITION BY [vendor_id, pickup_hour, pickup_zone_id][step % 3 + 1])
)
SELECT * EXCLUDE (step) FROM weighted WHERE step = 30
