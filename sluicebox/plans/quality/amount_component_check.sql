SELECT vendor_id, count(*) AS total_records, count(*) FILTER (finite) AS checked_records,
       count(*) FILTER (finite AND differs) AS failed_records,
       count(*) FILTER (finite AND differs AND is_valid) AS newly_rejected
FROM (
    SELECT vendor_id, is_valid,
           isfinite(total_amount) AND isfinite(fare_amount)
               AND isfinite(extra_amount) AND isfinite(tip_amount) AS finite,
           abs(total_amount - (fare_amount + extra_amount + tip_amount)) > 0.005 AS differs
    FROM checked
)
GROUP BY vendor_id
