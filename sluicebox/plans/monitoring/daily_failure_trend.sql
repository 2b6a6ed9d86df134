WITH days AS (
    SELECT began::DATE AS pickup_date, count(is_valid) AS row_count,
           count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 DAY) AS calendar (began)
    LEFT JOIN checked ON pickup_ts::DATE = began::DATE
    GROUP BY began
),
weeks AS (
    SELECT *, sum(row_count) OVER earlier AS week_rows,
           sum(invalid_rows) OVER earlier AS week_invalid
    FROM days
    WINDOW earlier AS (ORDER BY pickup_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT pickup_date, row_count, invalid_rows,
       1e2 * invalid_rows / nullif(row_count, 0) AS invalid_pct,
       1e2 * week_invalid / nullif(week_rows, 0) AS baseline_pct,
       coalesce(invalid_rows * week_rows > 2 * week_invalid * row_count, false) AS alert
FROM weeks
