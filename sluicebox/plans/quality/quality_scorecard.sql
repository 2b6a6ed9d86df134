WITH counts AS (
    SELECT rule_name, dimension,
           (SELECT count(*) FROM checked WHERE list_contains(failed, rule_name)) AS failed_records,
           (SELECT count(*) FROM bronze) AS total_records
    FROM rules
),
card AS (
    SELECT *, round_even(1e6 * failed_records / nullif(total_records, 0), 0) / 1e4 AS failed_pct
    FROM counts
)
SELECT * FROM card
ORDER BY failed_pct DESC, rule_name
