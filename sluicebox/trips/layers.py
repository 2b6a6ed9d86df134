"""Lazy transformations from bronze rows to trusted trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import (
    instant,
    month_bounds,
    month_start,
    seconds_between,
    utc_hour,
    within_period,
)
from sluicebox.operators.dedup import deduplicate
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.validation import flag_rows, rejected_rows, valid_rows
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, LINEAGE_COLUMNS, QUARANTINE_COLUMNS


def picked_up_in_period(limits: TripLimits = STANDARD_LIMITS) -> Column:
    """Return a predicate for pickups within the reporting period."""
    return within_period("pickup_ts", limits.period_start, limits.period_end)


def in_months_of_period(limits: TripLimits = STANDARD_LIMITS) -> Column:
    """Return a predicate for pickups in any month that overlaps the reporting period."""
    start, _ = month_bounds(f"{instant(limits.period_start):%Y-%m}")
    return within_period("pickup_ts", start, month_bounds(get_last_month(limits))[1])


def get_last_month(limits: TripLimits) -> str:
    """Return the last month of the reporting period, formatted like ``2023-05``."""
    return f"{instant(limits.period_end) - timedelta.resolution:%Y-%m}"


def with_duration(trips_df: DataFrame) -> DataFrame:
    """Add ``trip_duration_sec`` in signed whole seconds, or null if either timestamp is null."""
    return trips_df.withColumn(
        "trip_duration_sec", seconds_between("pickup_ts", "dropoff_ts")
    )


def time_features() -> dict[str, Column]:
    """Return expressions for UTC pickup month and hour, and duration in minutes to two decimals."""
    # Whole seconds / 60 never produces a tie at two decimals, so rint matches the much slower round.
    minutes = F.rint(seconds_between("pickup_ts", "dropoff_ts") * 100 / 60) / 100
    return {
        "pickup_month": month_start("pickup_ts"),
        "pickup_hour": utc_hour("pickup_ts"),
        "trip_duration_min": minutes,
    }


def with_time_features(trips_df: DataFrame) -> DataFrame:
    """Add the columns defined by ``time_features``."""
    return trips_df.withColumns(time_features())


def flag_trips(bronze_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return core, lineage and duration columns with per-rule flags, failed rules and validity.

    The rules may reference any column of ``bronze_df``.
    """
    extra_columns = [
        column
        for column in bronze_df.columns
        if column not in (*CORE_COLUMNS, *LINEAGE_COLUMNS)
    ]
    return flag_rows(with_duration(bronze_df), rules).drop(*extra_columns)


def get_valid_trips(
    bronze_df: DataFrame, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Return the rows that pass every rule, keeping duplicates and all columns."""
    # The rules already enforce the period, but a plain range filter lets the scan skip other years' files.
    return valid_rows(
        bronze_df.filter(picked_up_in_period(limits)), get_trip_rules(limits)
    )


def get_rejected_trips(
    bronze_df: DataFrame, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Return the rows to quarantine with core columns, failed rules and lineage, keeping duplicates."""
    return rejected_rows(bronze_df, get_trip_rules(limits), QUARANTINE_COLUMNS)


def trusted_trips(
    bronze_df: DataFrame, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Return deduplicated valid trips for silver and gold, adding time features after the shuffle."""
    return with_time_features(
        deduplicate(get_valid_trips(bronze_df, limits), CORE_COLUMNS)
    )
