SELECT *, CASE WHEN source_month <= '2023-03' THEN 1 ELSE 2 END AS load_number
FROM landed
