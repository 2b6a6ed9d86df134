WITH judged AS (
    SELECT *, coalesce(l_shipdate IS NOT NULL
                       AND l_extendedprice > 0 AND l_extendedprice <= 100000, false) AS is_valid
    FROM lineitem
),
marked AS (
    SELECT *, is_valid AND 1 = row_number() OVER (
                  PARTITION BY is_valid, l_orderkey, l_linenumber
                  ORDER BY l_shipdate DESC, l_extendedprice DESC) AS kept
    FROM judged
)
SELECT date_trunc('month', l_shipdate)::DATE AS ship_month,
       avg(l_extendedprice) AS avg_naive, avg(l_extendedprice) FILTER (kept) AS avg_trusted,
       count(*) AS lines_naive, count(*) FILTER (kept) AS lines_trusted
FROM marked
GROUP BY ship_month
HAVING lines_trusted > 0
