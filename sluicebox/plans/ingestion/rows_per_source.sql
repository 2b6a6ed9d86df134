SELECT source_file, count(*) AS row_count
FROM bronze
GROUP BY source_file
ORDER BY source_file
