-- A row is stored by the run of its file, and valid from the run whose period reaches its pickup.
WITH timed AS (
    SELECT *, right(source_month, 2)::INTEGER AS stored_in,
           if(is_valid, greatest(stored_in, month(pickup_ts)), 6) AS valid_from
    FROM landed_checked
),
first_valid AS (
    SELECT total_amount, month(pickup_ts) AS month, min(valid_from) AS valid_from
    FROM timed
    GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
)
SELECT run AS run_number,
       (SELECT count(*) FROM timed WHERE stored_in <= run) AS bronze_rows,
       (SELECT count(*) FROM timed WHERE stored_in <= run AND valid_from > run) AS quarantine_rows,
       (SELECT count(*) FROM first_valid WHERE valid_from <= run) AS gold_rows,
       (SELECT count(*) FROM timed WHERE stored_in < run AND valid_from = run) AS released_rows,
       (SELECT count(*) FROM first_valid WHERE valid_from = run AND month < run) AS late_trips,
       (SELECT avg(total_amount) FROM first_valid WHERE valid_from <= run) AS avg_trusted
FROM (VALUES (1), (2), (3), (4), (5)) AS runs (run)
