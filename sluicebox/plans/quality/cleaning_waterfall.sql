WITH steps AS (
    SELECT 0 AS step_number, 'raw' AS step_name
    UNION ALL SELECT rule_number, rule_name FROM rules
    UNION ALL SELECT 12, 'deduplicate'
),
remaining AS (
    SELECT step, total_amount
    FROM (SELECT unnest(range(12)) AS step, passes, total_amount FROM checked)
    WHERE NOT list_contains(passes[1:step], false)
    UNION ALL
    SELECT 12, total_amount FROM silver
)
SELECT step_number, step_name,
       coalesce(lag(count(step)) OVER (ORDER BY step_number) - count(step), 0) AS rows_removed,
       count(step) AS rows_left,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_amount_left
FROM steps LEFT JOIN remaining ON step = step_number
GROUP BY step_number, step_name
