SELECT pickup_month, round(avg(total_amount), 2) AS avg_naive, count(*) AS trips_naive
FROM checked
GROUP BY pickup_month
ORDER BY pickup_month NULLS FIRST
