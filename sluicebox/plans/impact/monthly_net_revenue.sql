WITH marked AS (
    SELECT pickup_month, total_amount,
           EXISTS (SELECT 1 FROM bronze r
                   WHERE r.vendor_id IS NOT DISTINCT FROM s.vendor_id
                     AND r.pickup_ts = s.pickup_ts AND r.dropoff_ts = s.dropoff_ts
                     AND r.total_amount = -s.total_amount) AS refunded
    FROM silver s
)
SELECT pickup_month, count(*) AS trips_trusted, count(*) FILTER (refunded) AS trips_refunded,
       round(sum(total_amount), 2) AS revenue_trusted,
       round(coalesce(sum(total_amount) FILTER (NOT refunded), 0), 2) AS revenue_net
FROM marked
GROUP BY pickup_month
ORDER BY pickup_month
