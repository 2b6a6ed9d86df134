"""Business metrics computed on both bronze and gold to show the impact of data cleaning.

The functions accept either stored tables or lazily derived layers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import month_bounds, within_period
from sluicebox.operators.dedup import COPIES, count_rows_per_key
from sluicebox.operators.impact import (
    NAIVE,
    TRUSTED,
    join_summaries,
    summarize,
    with_percent_change,
)
from sluicebox.trips.layers import in_months_of_period, with_time_features
from sluicebox.trips.rules import TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS

BY_MONTH = ["pickup_month"]
BY_HOUR = ["pickup_hour"]


def naive_amount_by_month(bronze_df: DataFrame) -> DataFrame:
    """Return the raw mean amount and row count per month, including out-of-period and null months."""
    return summarize(with_time_features(bronze_df), BY_MONTH, _amount_measures(), NAIVE)


def trusted_amount_by_month(gold_df: DataFrame) -> DataFrame:
    """Return the trusted mean amount and trip count per month."""
    return summarize(gold_df, BY_MONTH, _amount_measures(), TRUSTED)


def compare_amount_by_month(bronze_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return naive and trusted mean amounts per gold month, and the percent change of the rounded means."""
    joined_df = join_summaries(
        naive_amount_by_month(bronze_df), trusted_amount_by_month(gold_df), BY_MONTH
    )
    return with_percent_change(joined_df, "avg").orderBy(*BY_MONTH)


def compute_amount_impact(bronze_df: DataFrame, limits: TripLimits) -> DataFrame:
    """Compute the result of ``compare_amount_by_month`` in one bronze scan, without a gold table."""

    def weighted_mean(weight: Column) -> Column:
        total_weight = F.sum(F.when(F.isnotnull("total_amount"), weight))
        return F.try_divide(_sum_weighted_amount(weight), total_weight)

    return _compute_impact_by_month(bronze_df, limits, "avg", weighted_mean)


def compute_revenue_impact(bronze_df: DataFrame, limits: TripLimits) -> DataFrame:
    """Return naive and trusted revenue per trusted month, and the percent change of the rounded sums."""
    return _compute_impact_by_month(bronze_df, limits, "revenue", _sum_weighted_amount)


def naive_passengers_by_hour(bronze_df: DataFrame, month: str) -> DataFrame:
    """Return the raw mean passenger count per hour of day for one month, ignoring nulls."""
    month_df = bronze_df.filter(within_period("pickup_ts", *month_bounds(month)))
    return summarize(
        with_time_features(month_df), BY_HOUR, _passenger_measures(), NAIVE
    )


def trusted_passengers_by_hour(gold_df: DataFrame, month: str) -> DataFrame:
    """Return the trusted mean passenger count per hour of day for one month."""
    start, end = month_bounds(month)
    # The month filter prunes partitions if gold is stored; the range is pushed down if it is derived.
    month_df = gold_df.filter(
        (F.col("pickup_month") == start) & within_period("pickup_ts", start, end)
    )
    return summarize(month_df, BY_HOUR, _passenger_measures(), TRUSTED)


def compare_passengers_by_hour(
    bronze_df: DataFrame, gold_df: DataFrame, month: str
) -> DataFrame:
    """Return the month's naive and trusted mean passenger counts per hour of day with a trusted trip."""
    naive_df = naive_passengers_by_hour(bronze_df, month)
    return join_summaries(
        naive_df, trusted_passengers_by_hour(gold_df, month), BY_HOUR
    ).orderBy(*BY_HOUR)


def _compute_impact_by_month(
    bronze_df: DataFrame,
    limits: TripLimits,
    name: str,
    measure: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate distinct records by month, weighted by row count (naive) or by 1 if valid (trusted)."""
    distinct_df = with_time_features(
        count_rows_per_key(bronze_df.filter(in_months_of_period(limits)), CORE_COLUMNS)
    )
    weights = {
        NAIVE: F.col(COPIES),
        TRUSTED: F.when(get_trip_rules(limits).is_valid, 1),
    }
    monthly_df = distinct_df.groupBy(*BY_MONTH).agg(
        *(
            F.round(measure(weight), 2).alias(f"{name}_{suffix}")
            for suffix, weight in weights.items()
        ),
        *(F.sum(weight).alias(f"trips_{suffix}") for suffix, weight in weights.items()),
    )
    return with_percent_change(
        monthly_df.filter(F.col(f"trips_{TRUSTED}") > 0), name
    ).orderBy(*BY_MONTH)


def _sum_weighted_amount(weight: Column) -> Column:
    return F.sum(F.col("total_amount") * weight)


def _amount_measures() -> dict[str, Column]:
    return {"avg": F.round(F.avg("total_amount"), 2), "trips": F.count("*")}


def _passenger_measures() -> dict[str, Column]:
    return {"avg_pass": F.round(F.avg("passenger_count"), 3)}
