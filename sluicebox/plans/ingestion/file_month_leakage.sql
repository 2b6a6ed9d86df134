SELECT nullif(regexp_extract(source_file, '\d{4}-\d\d'), '') AS file_month,
       strftime(pickup_ts, '%Y-%m') AS trip_month,
       count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
       file_month <> trip_month AS misplaced
FROM checked
GROUP BY file_month, trip_month
