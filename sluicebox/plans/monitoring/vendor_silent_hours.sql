WITH hours AS (
    SELECT vendor_id::BIGINT AS vendor_id,
           unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 HOUR)) AS began
    FROM (VALUES (1), (2), (6), (7)) AS vendors (vendor_id)
),
silent AS (
    SELECT vendor_id, began,
           began - to_hours(row_number() OVER (PARTITION BY vendor_id ORDER BY began)) AS stretch
    FROM hours
    ANTI JOIN (SELECT vendor_id, date_trunc('hour', pickup_ts) AS began FROM bronze)
    USING (vendor_id, began)
)
SELECT vendor_id, min(began) AS gap_start, max(began) + INTERVAL 1 HOUR AS gap_end,
       count(*)::INTEGER AS silent_hours
FROM silent
GROUP BY vendor_id, stretch
HAVING count(*) >= 6
