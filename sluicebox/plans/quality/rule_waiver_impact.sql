WITH admitted AS (
    SELECT rule_name, total_amount, count(*) FILTER (NOT is_valid) AS regained
    FROM (SELECT *, unnest(rule_names) AS rule_name FROM checked)
    WHERE is_valid OR failed = [rule_name]
    GROUP BY rule_name, vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
)
SELECT rule_name, coalesce(sum(regained), 0)::BIGINT AS sole_failures,
       count(regained) AS trips_if_waived,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_if_waived
FROM rules LEFT JOIN admitted USING (rule_name)
GROUP BY rule_name
