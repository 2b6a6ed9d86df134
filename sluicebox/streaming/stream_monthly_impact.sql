WITH raw AS (
    SELECT pickup_month, avg(total_amount) AS avg_naive, count(*) AS trips_naive
    FROM checked
    GROUP BY pickup_month
),
clean AS (
    SELECT pickup_month, avg(total_amount) AS avg_trusted, count(*) AS trips_trusted
    FROM silver
    GROUP BY pickup_month
)
SELECT pickup_month, avg_naive, avg_trusted, trips_naive, trips_trusted
FROM clean JOIN raw USING (pickup_month)
