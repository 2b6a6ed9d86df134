SELECT date_trunc('hour', pickup_ts) AS window_start, vendor_id, count(*) AS row_count,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       avg(passenger_count) FILTER (is_valid) AS avg_passengers
FROM checked
WHERE pickup_ts IS NOT NULL
GROUP BY ALL
