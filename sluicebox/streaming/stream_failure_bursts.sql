WITH marked AS (
    SELECT pickup_zone_id, pickup_ts,
           pickup_ts > lag(pickup_ts) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM checked
    WHERE NOT is_valid AND pickup_ts IS NOT NULL AND pickup_zone_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_zone_id ORDER BY pickup_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_ts) AS burst
    FROM marked
)
SELECT pickup_zone_id, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts,
       count(*) AS invalid_rows
FROM numbered
GROUP BY pickup_zone_id, burst
HAVING count(*) > 1
