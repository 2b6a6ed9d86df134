WITH tally AS (
    SELECT count(*) AS total_records,
           [count(*) FILTER (l_extendedprice IS NULL),
            count(*) FILTER (l_extendedprice > 100000),
            count(*) FILTER (l_quantity < 1 OR l_quantity > 50),
            count(*) FILTER (l_returnflag NOT IN ('A', 'N', 'R')),
            count(*) FILTER (o_orderkey IS NULL),
            count(*) FILTER (l_shipdate <= o_orderdate),
            count(*) FILTER (l_shipdate < DATE '1995-01-01' OR l_shipdate >= DATE '2001-01-01')
           ] AS failures
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
),
card AS (
    SELECT unnest(['price_not_null', 'price_within_cap', 'quantity_in_range', 'return_flag_valid',
                   'order_known', 'ship_after_order', 'ship_within_period']) AS rule_name,
           unnest(['completeness', 'accuracy', 'validity', 'validity',
                   'consistency', 'consistency', 'timeliness']) AS dimension,
           unnest(failures) AS failed_records, total_records
    FROM tally
)
SELECT *, 1e2 * failed_records / nullif(total_records, 0) AS failed_pct
FROM card
