WITH phases (phase, bronze_until, silver_until, gold_until) AS (
    VALUES (1, TIMESTAMP '2023-03-01', TIMESTAMP '2023-03-01', TIMESTAMP '2023-03-01'),
           (2, TIMESTAMP '2023-05-01', TIMESTAMP '2023-05-01', TIMESTAMP '2023-03-01'),
           (3, TIMESTAMP '2023-05-01', TIMESTAMP 'infinity', TIMESTAMP 'infinity')
),
cells AS (
    SELECT *, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH)) AS month
    FROM phases
),
first_seen AS (
    SELECT pickup_month, total_amount, min(ingestion_ts) AS loaded
    FROM valid
    GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, pickup_month
),
raw AS (
    SELECT phase, month, count(*) AS bronze_rows, avg(total_amount) AS avg_naive
    FROM cells JOIN checked ON pickup_month = month AND ingestion_ts < bronze_until
    GROUP BY ALL
),
trusted AS (
    SELECT phase, month,
           count(*) FILTER (loaded < silver_until) AS silver_rows,
           count(*) FILTER (loaded < gold_until) AS gold_rows,
           avg(total_amount) FILTER (loaded < gold_until) AS avg_trusted
    FROM cells JOIN first_seen ON pickup_month = month
    GROUP BY ALL
)
SELECT phase, month AS pickup_month, coalesce(bronze_rows, 0) AS bronze_rows,
       coalesce(silver_rows, 0) AS silver_rows, coalesce(gold_rows, 0) AS gold_rows,
       avg_naive, avg_trusted
FROM cells LEFT JOIN raw USING (phase, month) LEFT JOIN trusted USING (phase, month)
