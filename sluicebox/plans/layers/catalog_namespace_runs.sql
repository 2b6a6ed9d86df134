SELECT dataset,
       unnest(['bronze', 'flagged', 'quarantine', 'silver', 'gold', 'view', 'history']) AS layer,
       unnest([all_rows, all_rows, all_rows - valid_rows, trip_count, trip_count, trip_count, 11])
           AS row_count
FROM (
    SELECT 'monthly' AS dataset, * FROM landed_counts
    UNION ALL
    SELECT 'feeds', count(*), count(*) FILTER (is_valid), (SELECT count(*) FROM silver) FROM checked
)
