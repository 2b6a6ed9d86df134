WITH lags AS (
    SELECT vendor_id, date_trunc('month', ingestion_ts)::TIMESTAMP AS ingestion_month,
           date_diff('second', dropoff_ts, ingestion_ts) AS waited
    FROM bronze
    WHERE dropoff_ts IS NOT NULL
)
SELECT vendor_id, ingestion_month, count(*) AS row_count,
       list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_lag_sec,
       list(waited ORDER BY waited)[(95 * count(*) + 99) // 100] AS p95_lag_sec,
       max(waited) AS max_lag_sec,
       count(*) FILTER (waited > 14 * 86400) AS late_rows,
       count(*) FILTER (waited < 0) AS future_rows
FROM lags
GROUP BY vendor_id, ingestion_month
