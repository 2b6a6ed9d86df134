WITH raw AS (
    SELECT pickup_month, round(sum(total_amount), 2) AS revenue_naive, count(*) AS trips_naive
    FROM checked
    GROUP BY pickup_month
),
clean AS (
    SELECT pickup_month, round(sum(total_amount), 2) AS revenue_trusted, count(*) AS trips_trusted
    FROM silver
    GROUP BY pickup_month
)
SELECT pickup_month, revenue_naive, revenue_trusted,
       round(100 * (revenue_trusted - revenue_naive) / nullif(revenue_naive, 0), 2) AS delta_pct,
       trips_naive, trips_trusted
FROM clean JOIN raw USING (pickup_month)
ORDER BY pickup_month
