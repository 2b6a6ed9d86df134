WITH dimensions AS (SELECT dimension, list(rule_name) AS members FROM rules GROUP BY dimension),
counts AS (
    SELECT dimension,
           (SELECT count(*) FROM checked WHERE list_has_any(failed, members)) AS failed_records
    FROM dimensions
    UNION ALL
    SELECT 'uniqueness', (SELECT count(*) FROM valid) - (SELECT count(*) FROM silver)
)
SELECT *, 1e2 * failed_records / nullif(total_records, 0) AS failed_pct
FROM (SELECT *, (SELECT count(*) FROM bronze) AS total_records FROM counts)
