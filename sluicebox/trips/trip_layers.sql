-- Definitions shared by the cross-check statements. All times are zone-less UTC from here on.
WITH bronze AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(pickup_ts)) AS pickup_ts,
        make_timestamp(epoch_us(dropoff_ts)) AS dropoff_ts,
        make_timestamp(epoch_us(ingestion_ts)) AS ingestion_ts)
    FROM trips
),
rules (rule_number, rule_name, dimension) AS (
    VALUES (1, 'pickup_not_null', 'completeness'),
           (2, 'dropoff_not_null', 'completeness'),
           (3, 'total_amount_not_null', 'completeness'),
           (4, 'passenger_count_not_null', 'completeness'),
           (5, 'total_amount_positive', 'validity'),
           (6, 'total_amount_within_cap', 'accuracy'),
           (7, 'passenger_count_in_range', 'validity'),
           (8, 'dropoff_after_pickup', 'consistency'),
           (9, 'trip_duration_within_24h', 'validity'),
           (10, 'pickup_within_period', 'timeliness'),
           (11, 'vendor_id_valid', 'validity')
),
checked AS (
    SELECT *,
           date_trunc('month', pickup_ts)::TIMESTAMP AS pickup_month,
           hour(pickup_ts)::INTEGER AS pickup_hour,
           date_diff('second', pickup_ts, dropoff_ts) AS seconds,
           [pickup_ts IS NOT NULL,
            dropoff_ts IS NOT NULL,
            total_amount IS NOT NULL,
            passenger_count IS NOT NULL,
            total_amount > 0,
            total_amount <= 1000,
            passenger_count BETWEEN 1 AND 6,
            dropoff_ts > pickup_ts,
            seconds BETWEEN 1 AND 86400,
            pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01',
            vendor_id IN (1, 2, 6, 7)] AS passes,
           list_where(rule_names, [p IS FALSE FOR p IN passes]) AS failed,
           coalesce(array_to_string(failed, ','), '') AS dq_failed_rules,
           len(failed) = 0 AS is_valid
    FROM (SELECT *, (SELECT list(rule_name ORDER BY rule_number) FROM rules) AS rule_names
          FROM bronze)
),
valid AS (
    SELECT * FROM checked WHERE is_valid
),
silver AS (
    SELECT DISTINCT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
           pickup_month, pickup_hour, round(seconds / 60, 2) AS trip_duration_min
    FROM valid
),
landed AS (
    SELECT vendorid::BIGINT AS vendor_id, passenger_count::DOUBLE AS passenger_count, total_amount,
           make_timestamp(pickup) AS pickup_ts, make_timestamp(dropoff) AS dropoff_ts, source_month
    FROM (
        SELECT '2023-01' AS source_month, vendorid, passenger_count, total_amount,
               epoch_us(tpep_pickup_datetime) AS pickup, epoch_us(tpep_dropoff_datetime) AS dropoff
        FROM landing_2023_01
        UNION ALL
        SELECT '2023-02', vendorid, passenger_count, total_amount,
               epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime)
        FROM landing_2023_02
        UNION ALL
        SELECT '2023-03', vendorid, passenger_count, total_amount,
               epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime)
        FROM landing_2023_03
        UNION ALL
        SELECT '2023-04', vendorid, passenger_count, total_amount,
               epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime)
        FROM landing_2023_04
        UNION ALL
        SELECT '2023-05', vendorid, passenger_count, total_amount,
               epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime)
        FROM landing_2023_05
    )
),
landed_checked AS (
    SELECT *,
           coalesce(vendor_id IN (1, 2, 6, 7), true)
           AND passenger_count BETWEEN 1 AND 6
           AND total_amount > 0 AND total_amount <= 1000
           AND pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01'
           AND date_diff('second', pickup_ts, dropoff_ts) BETWEEN 1 AND 86400 AS is_valid
    FROM landed
),
landed_counts AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (is_valid) AS valid_rows,
           count(DISTINCT (vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts))
               FILTER (is_valid) AS trip_count
    FROM landed_checked
)
