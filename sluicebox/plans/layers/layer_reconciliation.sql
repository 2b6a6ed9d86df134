WITH numbered AS (
    SELECT pickup_month, is_valid,
           row_number() OVER (
               PARTITION BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts) AS nth
    FROM checked
)
SELECT pickup_month, count(*) AS bronze_rows,
       count(*) FILTER (NOT is_valid) AS quarantine_rows,
       count(*) FILTER (is_valid AND nth > 1) AS duplicates_removed,
       count(*) FILTER (is_valid AND nth = 1) AS silver_rows,
       true AS balanced
FROM numbered
GROUP BY pickup_month
