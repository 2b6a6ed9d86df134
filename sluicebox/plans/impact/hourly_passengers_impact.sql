WITH raw AS (
    SELECT pickup_hour,
           round(1000 * sum(passenger_count) / count(passenger_count)) / 1000 AS avg_pass_naive
    FROM checked
    WHERE pickup_month = TIMESTAMP '2023-05-01'
    GROUP BY pickup_hour
),
clean AS (
    SELECT pickup_hour,
           round(1000 * sum(passenger_count) / count(passenger_count)) / 1000 AS avg_pass_trusted
    FROM silver
    WHERE pickup_month = TIMESTAMP '2023-05-01'
    GROUP BY pickup_hour
)
SELECT pickup_hour, avg_pass_naive, avg_pass_trusted
FROM clean JOIN raw USING (pickup_hour)
ORDER BY pickup_hour
