SELECT dq_failed_rules, len(failed)::INTEGER AS rule_count, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count,
       1e2 * count(*) / sum(count(*)) OVER () AS share_pct
FROM checked
WHERE NOT is_valid
GROUP BY dq_failed_rules, failed
