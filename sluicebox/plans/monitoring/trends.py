"""Trend monitoring for ingestion lag, outages, and drift in failure rates and amounts."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.numbers import percent_of
from sluicebox.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    instant,
    month_start,
    seconds_between,
    utc_date,
)
from sluicebox.operators.combine import join_null_safe
from sluicebox.operators.drift import (
    compute_daily_rate_alerts,
    compute_monthly_ks_distance,
    find_scorecard_regressions,
)
from sluicebox.operators.intervals import find_activity_gaps
from sluicebox.operators.quantiles import exact_quantiles_by_blocks
from sluicebox.sources.datasets import read_table
from sluicebox.trips.layers import picked_up_in_period, trusted_trips, get_valid_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips

LAG_QUANTILES = {"median_lag_sec": Fraction(1, 2), "p95_lag_sec": Fraction(95, 100)}


def arrival_lag(
    spark: SparkSession, data_dir: str, late_after_days: int = 14
) -> DataFrame:
    """Measure the lag from dropoff to ingestion per vendor and ingestion month."""
    keys = ["vendor_id", "ingestion_month"]
    lags_df = (
        read_trips(spark, data_dir)
        .filter("dropoff_ts IS NOT NULL")
        .select(
            "vendor_id",
            month_start("ingestion_ts").alias("ingestion_month"),
            seconds_between("dropoff_ts", "ingestion_ts").alias("lag"),
        )
    )
    counts_df = lags_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.max("lag").alias("max_lag_sec"),
        F.count_if(F.col("lag") > late_after_days * DAY_SECONDS).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
    )
    quantiles_df = exact_quantiles_by_blocks(
        lags_df, keys, "lag", LAG_QUANTILES, HOUR_SECONDS
    )
    return join_null_safe(counts_df, quantiles_df, keys).select(
        *keys, "row_count", *LAG_QUANTILES, "max_lag_sec", "late_rows", "future_rows"
    )


def month_completeness(
    spark: SparkSession,
    data_dir: str,
    days_after: tuple[int, ...] = (0, 1, 3, 7, 14, 30),
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Report the percentage of a month's trusted trips loaded by each day offset after month end.

    Use this to decide how long to wait before publishing a month and when to backfill it.
    """
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits)
    trips_df = valid_df.groupBy(*CORE_COLUMNS).agg(
        F.min("ingestion_ts").alias("first_loaded")
    )
    delay_days = F.date_diff(
        utc_date("first_loaded"), F.last_day(utc_date("pickup_ts"))
    ).alias("delay")
    delay_counts_df = trips_df.groupBy(
        month_start("pickup_ts").alias("pickup_month"), delay_days
    ).count()
    return (
        delay_counts_df.withColumn("days_after", F.explode(F.lit(list(days_after))))
        .groupBy("pickup_month", "days_after")
        .agg(
            F.expr("sum(if(delay <= days_after, count, 0)) AS trips_loaded"),
            F.expr("sum(count) AS trips_trusted"),
        )
        .withColumn("loaded_pct", percent_of("trips_loaded", "trips_trusted"))
    )


def vendor_silent_hours(
    spark: SparkSession,
    data_dir: str,
    limits: TripLimits = STANDARD_LIMITS,
    min_hours: int = 6,
) -> DataFrame:
    """Find data gaps of at least ``min_hours`` in which a known vendor reported no trips."""
    return find_activity_gaps(
        read_trips(spark, data_dir),
        key="vendor_id",
        expected=limits.vendors,
        ts="pickup_ts",
        start=limits.period_start,
        end=limits.period_end,
        min_hours=min_hours,
    )


def daily_failure_trend(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Track the daily failure rate and alert when it exceeds twice the preceding week's rate."""
    trips_df = read_trips(spark, data_dir).filter(picked_up_in_period(limits))
    first_day = instant(limits.period_start).date()
    last_day = (instant(limits.period_end) - timedelta(microseconds=1)).date()
    is_invalid = get_trip_rules(limits).any_fails
    daily_rates_df = compute_daily_rate_alerts(
        trips_df, utc_date("pickup_ts"), is_invalid, first_day, last_day
    )
    return daily_rates_df.withColumnRenamed("day", "pickup_date")


def history_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a rule's failure rate exceeds 3x its rate over the previous five runs."""
    return find_scorecard_regressions(read_table(spark, data_dir, "dq_history"))


def amount_drift(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Measure month-over-month drift in each vendor's trusted amounts using the KS distance."""
    trusted_df = trusted_trips(read_trips(spark, data_dir), limits)
    drift_df = compute_monthly_ks_distance(
        trusted_df, ["vendor_id"], "pickup_month", "total_amount"
    )
    return drift_df.withColumnsRenamed(
        {"rows_current": "trips_current", "rows_previous": "trips_previous"}
    )
