WITH layers AS (
    SELECT 'bronze' AS layer, vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
    FROM bronze
    UNION ALL
    SELECT 'silver', vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
    FROM silver
),
cells AS (
    SELECT layer, unnest(range(5)) AS place,
           unnest([vendor_id, passenger_count, total_amount,
                   floor(epoch(pickup_ts)), floor(epoch(dropoff_ts))]::DOUBLE[]) AS x,
           unnest([vendor_id, 0, 0, epoch_us(pickup_ts), epoch_us(dropoff_ts)]) AS full_precision,
           true AS present
    FROM layers
),
grid AS (
    SELECT layer, unnest(range(5)) AS place,
           unnest(['vendor_id', 'passenger_count', 'total_amount', 'pickup_ts', 'dropoff_ts'])
               AS column_name
    FROM (VALUES ('bronze'), ('silver')) AS named (layer)
)
SELECT layer, column_name, count(present) AS row_count, count(present) - count(x) AS null_count,
       count(*) FILTER (isnan(x)) AS nan_count,
       count(DISTINCT (x, full_precision)) FILTER (NOT isnan(x)) AS distinct_count,
       min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value
FROM grid LEFT JOIN cells USING (layer, place)
GROUP BY layer, column_name
