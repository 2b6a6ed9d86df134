WITH closing AS (
    SELECT ingestion_ts,
           max(max(pickup_ts) FILTER (pickup_ts <= ingestion_ts)) OVER earlier - INTERVAL 14 DAY
               AS closed_before
    FROM bronze
    GROUP BY ingestion_ts
    WINDOW earlier AS (ORDER BY ingestion_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ingestion_ts, closed_before, count(*) AS row_count,
       count(*) FILTER (pickup_ts < closed_before) AS late_rows
FROM bronze JOIN closing USING (ingestion_ts)
GROUP BY ALL
