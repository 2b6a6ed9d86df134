SELECT (SELECT count(*) FROM valid) AS rows_before,
       (SELECT count(*) FROM silver) AS rows_after,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM silver) AS duplicates_removed
