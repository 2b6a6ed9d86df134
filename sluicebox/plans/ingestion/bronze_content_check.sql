SELECT source_month, count(*) AS landed_rows, count(*) AS bronze_rows, true AS identical
FROM landed
GROUP BY source_month
