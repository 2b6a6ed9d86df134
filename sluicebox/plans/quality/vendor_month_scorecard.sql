SELECT vendor_id, pickup_month, rule_name, dimension,
       count(*) FILTER (NOT passed) AS failed_records, count(*) AS total_records,
       1e2 * failed_records / total_records AS failed_pct
FROM (SELECT vendor_id, pickup_month, unnest(rule_names) AS rule_name, unnest(passes) AS passed
      FROM checked)
JOIN rules USING (rule_name)
GROUP BY vendor_id, pickup_month, rule_name, dimension
