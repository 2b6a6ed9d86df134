WITH raw AS (
    SELECT pickup_month, round(avg(total_amount), 2) AS avg_naive, count(*) AS trips_naive
    FROM checked
    GROUP BY pickup_month
),
clean AS (
    SELECT pickup_month, round(avg(total_amount), 2) AS avg_trusted, count(*) AS trips_trusted
    FROM silver
    GROUP BY pickup_month
)
SELECT pickup_month, avg_naive, avg_trusted,
       round(100 * (avg_trusted - avg_naive) / nullif(avg_naive, 0), 2) AS delta_pct,
       trips_naive, trips_trusted
FROM clean JOIN raw USING (pickup_month)
ORDER BY pickup_month
