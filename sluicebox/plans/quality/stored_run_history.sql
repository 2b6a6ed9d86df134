WITH runs (run_ts, loaded_before, cap) AS (
    VALUES (TIMESTAMP '2023-03-01', TIMESTAMP '2023-03-01', 1000),
           (TIMESTAMP '2023-05-01', TIMESTAMP '2023-05-01', 1000),
           (TIMESTAMP '2023-08-01', TIMESTAMP 'infinity', 150)
),
cards AS (
    SELECT rule_name, dimension,
           count(*) FILTER (if(rule_name = 'total_amount_within_cap',
                               total_amount > cap, NOT passes[rule_number])) AS failed_records,
           count(ingestion_ts) AS total_records,
           round_even(1e6 * failed_records / nullif(total_records, 0), 0) / 1e4 AS failed_pct,
           run_ts
    FROM runs CROSS JOIN rules LEFT JOIN checked ON ingestion_ts < loaded_before
    GROUP BY run_ts, rule_name, dimension
)
SELECT rank() OVER (ORDER BY run_ts DESC, failed_pct DESC) AS sort_rank, *
FROM cards
ORDER BY sort_rank, rule_name
