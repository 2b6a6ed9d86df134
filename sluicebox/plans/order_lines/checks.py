"""Quality rules, deduplication and raw versus trusted comparison for order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.dedup import deduplicate_by_max
from sluicebox.operators.impact import compare_layers
from sluicebox.operators.rules import (
    CONSISTENCY,
    TIMELINESS,
    RuleSet,
    after,
    at_most,
    greater_than,
    in_range,
    not_null,
    one_of,
)
from sluicebox.operators.scorecards import build_scorecard_from_quarantine
from sluicebox.operators.validation import (
    FAILED_RULES_COLUMN,
    rejected_rows,
    valid_rows,
)
from sluicebox.sources.datasets import read_table
from sluicebox.sources.warehouse import Warehouse

LINE_QUARANTINE = "order_lines_quarantine"
LINE_KEY = ("l_orderkey", "l_linenumber")
MAX_PRICE = 100_000


def line_rules() -> RuleSet:
    """Return the validation rules for order lines left-joined to their orders."""
    return RuleSet(
        [
            not_null("price_not_null", "l_extendedprice"),
            at_most("price_within_cap", "l_extendedprice", MAX_PRICE),
            in_range("quantity_in_range", "l_quantity", 1, 50),
            one_of("return_flag_valid", "l_returnflag", ["A", "N", "R"]),
            not_null("order_known", "o_orderkey", CONSISTENCY),
            after("ship_after_order", "l_shipdate", "o_orderdate"),
            in_range(
                "ship_within_period", F.year("l_shipdate"), 1995, 2000, TIMELINESS
            ),
        ]
    )


def price_rules() -> RuleSet:
    """Return the rules an order line must pass to be included in the monthly mean price."""
    return RuleSet(
        [
            not_null("ship_date_not_null", "l_shipdate"),
            not_null("price_not_null", "l_extendedprice"),
            greater_than("price_positive", "l_extendedprice", 0),
            at_most("price_within_cap", "l_extendedprice", MAX_PRICE),
        ]
    )


def order_lines_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate order lines joined to their orders, quarantine failures and return a scorecard."""
    warehouse = warehouse or Warehouse.scratch(spark, "order_lines")
    lines_df, orders_df = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders")
    )
    joined_df = lines_df.join(
        orders_df, F.col("l_orderkey") == F.col("o_orderkey"), "left"
    )
    rules = line_rules()
    rejected_df = rejected_rows(
        joined_df, rules, [*lines_df.columns, FAILED_RULES_COLUMN]
    )
    # Count failures from the stored quarantine table to avoid recomputing the join.
    return build_scorecard_from_quarantine(
        warehouse.replace(LINE_QUARANTINE, rejected_df), rules, lines_df
    )


def order_lines_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's mean price over all lines and over their latest valid versions."""
    lines_df = read_table(spark, data_dir, "lineitem")
    trusted_df = deduplicate_by_max(
        valid_rows(lines_df, price_rules()), LINE_KEY, ["l_shipdate", "l_extendedprice"]
    )
    ship_month = F.trunc("l_shipdate", "month")
    return compare_layers(
        lines_df.withColumn("ship_month", ship_month),
        trusted_df.withColumn("ship_month", ship_month),
        ["ship_month"],
        {"avg": F.avg("l_extendedprice"), "lines": F.count("*")},
    )
