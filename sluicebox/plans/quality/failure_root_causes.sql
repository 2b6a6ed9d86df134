WITH segments AS (
    SELECT vendor_id, payment_type, pickup_zone_id, pickup_date, pickup_hour,
           5 - bit_count(
               grouping(vendor_id, payment_type, pickup_zone_id, pickup_date, pickup_hour)
           ) AS fixed,
           count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
           (SELECT count(*) FROM checked) AS all_rows,
           (SELECT count(*) FROM checked WHERE NOT is_valid) AS all_invalid
    FROM (SELECT *, pickup_ts::DATE AS pickup_date FROM checked)
    GROUP BY CUBE (vendor_id, payment_type, pickup_zone_id, pickup_date, pickup_hour)
)
SELECT vendor_id, payment_type, pickup_zone_id, pickup_date, pickup_hour, row_count, invalid_rows,
       (invalid_rows / row_count) / (all_invalid / all_rows) AS lift
FROM segments
WHERE fixed BETWEEN 1 AND 3
  AND fixed = list_count([vendor_id, payment_type, pickup_zone_id, year(pickup_date), pickup_hour])
  AND invalid_rows >= 5 AND 100 * invalid_rows >= all_invalid
  AND invalid_rows::HUGEINT * all_rows >= 2 * row_count::HUGEINT * all_invalid
