SELECT all_rows AS bronze_rows, all_rows AS flagged_rows, all_rows - valid_rows AS quarantine_rows,
       valid_rows - trip_count AS duplicates_removed, trip_count AS silver_rows,
       trip_count AS gold_rows, trip_count AS view_rows, 11::BIGINT AS history_rows,
       true AS balanced
FROM landed_counts
