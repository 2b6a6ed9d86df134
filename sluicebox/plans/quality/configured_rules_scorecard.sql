WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM bronze),
specs AS (
    SELECT *,
           list_position(['vendor_id', 'passenger_count', 'total_amount', 'pickup_zone_id',
                          'dropoff_zone_id', 'trip_distance', 'payment_type', 'fare_amount',
                          'extra_amount', 'tip_amount'], target_column) AS place,
           place IS NOT NULL
           AND check_kind IN ('not_null', 'greater_than', 'at_most', 'in_range', 'one_of') AS usable
    FROM rule_specs
),
cells AS (
    SELECT row_id, unnest(range(1, 11)) AS place,
           unnest([vendor_id, passenger_count, total_amount, pickup_zone_id,
                   dropoff_zone_id, trip_distance, payment_type, fare_amount,
                   extra_amount, tip_amount]::DOUBLE[]) AS x
    FROM numbered
),
failures AS (
    SELECT row_id, rule_name, on_fail
    FROM cells JOIN specs USING (place)
    WHERE CASE check_kind
              WHEN 'not_null' THEN x IS NULL
              WHEN 'greater_than' THEN x <= low_limit
              WHEN 'at_most' THEN x > high_limit
              WHEN 'in_range' THEN x < low_limit OR x > high_limit
              WHEN 'one_of' THEN NOT list_contains(allowed_values, x)
          END
),
counts AS (
    SELECT rule_name, dimension, usable, if(usable, count(row_id), NULL) AS failed_records,
           (SELECT count(*) FROM bronze) AS total_records
    FROM specs LEFT JOIN failures USING (rule_name)
    GROUP BY rule_name, dimension, usable
)
SELECT *, 1e2 * failed_records / nullif(total_records, 0) AS failed_pct
FROM counts
