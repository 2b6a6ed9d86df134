WITH routed AS (
    SELECT *, (round(total_amount::VARCHAR::DECIMAL(30, 20), 2) * 100)::BIGINT AS cents
    FROM valid
),
quartiles AS (
    SELECT pickup_zone_id, dropoff_zone_id,
           list(cents ORDER BY cents)[(count(*) + 3) // 4] AS q1_cents,
           list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS q3_cents
    FROM routed
    GROUP BY pickup_zone_id, dropoff_zone_id
)
SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
       pickup_zone_id, dropoff_zone_id, q1_cents, q3_cents
FROM routed JOIN quartiles USING (pickup_zone_id, dropoff_zone_id)
WHERE cents > q3_cents + 3 * (q3_cents - q1_cents)
