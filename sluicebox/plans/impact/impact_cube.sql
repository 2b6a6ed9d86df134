WITH marked AS (
    SELECT *,
           is_valid AND 1 = row_number() OVER (
               PARTITION BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts) AS kept
    FROM checked
)
SELECT ['vmh', 'vm', 'vh', 'v', 'mh', 'm', 'h', 'total']
           [grouping(vendor_id, pickup_month, pickup_hour) + 1] AS grouped_by,
       vendor_id, pickup_month, pickup_hour,
       count(*) AS trips_naive, count(*) FILTER (kept) AS trips_trusted,
       avg(total_amount) AS avg_naive, avg(total_amount) FILTER (kept) AS avg_trusted,
       avg(passenger_count) AS avg_pass_naive,
       avg(passenger_count) FILTER (kept) AS avg_pass_trusted
FROM marked
GROUP BY CUBE (vendor_id, pickup_month, pickup_hour)
HAVING count(*) > 0
