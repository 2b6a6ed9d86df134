WITH RECURSIVE remaining (cut, pickup_zone_id, total_amount) AS (
    SELECT 0, pickup_zone_id, total_amount FROM valid WHERE pickup_zone_id IS NOT NULL
    UNION ALL
    SELECT cut + 1, pickup_zone_id, total_amount
    FROM remaining
    WHERE cut < 10
    WINDOW peers AS (PARTITION BY pickup_zone_id)
    QUALIFY total_amount
        <= avg(total_amount) OVER peers + 3 * stddev_pop(total_amount) OVER peers + 0.005
),
figures AS (
    SELECT cut, pickup_zone_id, count(*) AS n, avg(total_amount) AS middle,
           middle + 3 * stddev_pop(total_amount) + 0.005 AS cap
    FROM remaining
    GROUP BY cut, pickup_zone_id
)
SELECT pickup_zone_id, max(n) AS row_count, min(n) AS rows_kept,
       (count(DISTINCT n) - 1)::INTEGER AS rounds,
       arg_max(middle, cut) AS mean_amount, arg_max(cap, cut) AS amount_limit
FROM figures
GROUP BY pickup_zone_id
