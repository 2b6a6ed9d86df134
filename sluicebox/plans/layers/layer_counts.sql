SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze
UNION ALL
SELECT 'quarantine', count(*) FROM checked WHERE NOT is_valid
UNION ALL
SELECT 'silver', count(*) FROM silver
