SELECT pickup_hour,
       round(1000 * sum(passenger_count) / count(passenger_count)) / 1000 AS avg_pass_naive
FROM checked
WHERE pickup_month = TIMESTAMP '2023-05-01'
GROUP BY pickup_hour
ORDER BY pickup_hour
