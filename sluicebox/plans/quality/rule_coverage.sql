SELECT 'builtin' AS rule_set, count(*) AS rule_count, count(DISTINCT dimension) AS dimension_count,
       string_agg(DISTINCT dimension, ',' ORDER BY dimension) AS dimensions
FROM rules
UNION ALL
SELECT 'configured', count(*), count(DISTINCT dimension),
       coalesce(string_agg(DISTINCT dimension, ',' ORDER BY dimension), '')
FROM rule_specs
