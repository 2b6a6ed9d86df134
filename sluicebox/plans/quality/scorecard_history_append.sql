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
SELECT rule_name, dimension, failed_records, total_records, failed_pct,
       make_timestamp(epoch_us(run_ts)) AS run_ts, NULL::VARCHAR AS dataset
FROM dq_history
UNION ALL
SELECT *, TIMESTAMP '2023-08-01', NULL FROM card
UNION ALL
SELECT *, TIMESTAMP '2023-08-02', 'trips' FROM card
