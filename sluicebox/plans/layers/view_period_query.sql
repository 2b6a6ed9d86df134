SELECT pickup_ts::DATE AS pickup_date, vendor_id, count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue, avg(total_amount) AS avg_ticket,
       avg(passenger_count) AS avg_passengers
FROM silver
WHERE pickup_ts >= TIMESTAMP '2023-03-10 12:00:00' AND pickup_ts < TIMESTAMP '2023-04-20 12:00:00'
GROUP BY ALL
