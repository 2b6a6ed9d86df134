SELECT count(*) FILTER (NOT passes[1]) AS pickup_not_null,
       count(*) FILTER (NOT passes[2]) AS dropoff_not_null,
       count(*) FILTER (NOT passes[3]) AS total_amount_not_null,
       count(*) FILTER (NOT passes[4]) AS passenger_count_not_null,
       count(*) FILTER (NOT passes[5]) AS total_amount_positive,
       count(*) FILTER (NOT passes[6]) AS total_amount_within_cap,
       count(*) FILTER (NOT passes[7]) AS passenger_count_in_range,
       count(*) FILTER (NOT passes[8]) AS dropoff_after_pickup,
       count(*) FILTER (NOT passes[9]) AS trip_duration_within_24h,
       count(*) FILTER (NOT passes[10]) AS pickup_within_period,
       count(*) FILTER (NOT passes[11]) AS vendor_id_valid,
       count(*) FILTER (NOT is_valid) AS any_failure,
       count(*) AS total_records,
       round_even(1e4 * any_failure / nullif(total_records, 0), 0) / 100 AS any_failure_pct
FROM checked
