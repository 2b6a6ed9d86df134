WITH runs AS (
    SELECT *, sum(failed_records) OVER earlier AS earlier_failed,
           sum(total_records) OVER earlier AS earlier_total
    FROM dq_history
    WHERE total_records > 0
    WINDOW earlier AS (
        PARTITION BY rule_name ORDER BY run_ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT rule_name, make_timestamp(epoch_us(run_ts)) AS run_ts, failed_records, total_records,
       1e2 * failed_records / total_records AS current_pct,
       1e2 * earlier_failed / earlier_total AS baseline_pct
FROM runs
WHERE failed_records >= 10 AND failed_records * earlier_total > 3 * earlier_failed * total_records
