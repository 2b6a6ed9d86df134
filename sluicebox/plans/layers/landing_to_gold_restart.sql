SELECT run_number,
       unnest(['bronze', 'flagged', 'quarantine', 'silver', 'gold', 'history']) AS layer,
       unnest([all_rows, all_rows, all_rows - valid_rows, trip_count, trip_count, 11 * run_number])
           AS row_count
FROM (SELECT *, unnest([1, 2]) AS run_number FROM landed_counts)
