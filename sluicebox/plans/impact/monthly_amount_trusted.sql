SELECT pickup_month, round(avg(total_amount), 2) AS avg_trusted, count(*) AS trips_trusted
FROM silver
GROUP BY pickup_month
ORDER BY pickup_month
