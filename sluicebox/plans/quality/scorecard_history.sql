SELECT rank() OVER (ORDER BY h.run_ts DESC, failed_pct DESC) AS sort_rank,
       rule_name, dimension, failed_records, total_records, failed_pct,
       make_timestamp(epoch_us(h.run_ts)) AS run_ts
FROM dq_history h
ORDER BY sort_rank, rule_name
