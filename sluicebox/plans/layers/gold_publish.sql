SELECT pickup_month, count(*) AS trips, round(avg(total_amount), 2) AS avg_ticket
FROM silver
GROUP BY pickup_month
ORDER BY pickup_month
