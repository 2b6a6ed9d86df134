WITH loads AS (
    SELECT source_file, ingestion_ts, count(*) AS load_rows,
           lag(ingestion_ts) OVER by_time AS previous_ingestion_ts,
           lag(count(*)) OVER by_time AS previous_rows
    FROM bronze
    GROUP BY source_file, ingestion_ts
    WINDOW by_time AS (PARTITION BY source_file ORDER BY ingestion_ts)
),
kept AS (
    SELECT source_file, ingestion_ts, count(*) AS kept_rows
    FROM (
        SELECT source_file, ingestion_ts,
               vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
        FROM bronze
        INTERSECT ALL
        SELECT l.source_file, l.ingestion_ts,
               vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
        FROM bronze b
        JOIN loads l ON l.source_file = b.source_file AND l.previous_ingestion_ts = b.ingestion_ts
    )
    GROUP BY ALL
)
SELECT source_file, ingestion_ts, previous_ingestion_ts, coalesce(kept_rows, 0) AS rows_kept,
       load_rows - rows_kept AS rows_added, previous_rows - rows_kept AS rows_removed
FROM loads LEFT JOIN kept USING (source_file, ingestion_ts)
WHERE previous_ingestion_ts IS NOT NULL
