"""Repairs for rejected trips that can be corrected using values from the same row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.columns import sum_of
from sluicebox.operators.repairs import Repair, propose_repairs
from sluicebox.operators.validation import FAILED_RULES_COLUMN, with_reasons_as_text
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import (
    AMOUNT_COMPONENTS,
    CORE_COLUMNS,
    LINEAGE_COLUMNS,
    read_trips,
)


def trip_repairs(limits: TripLimits = STANDARD_LIMITS) -> list[Repair]:
    """Return repairs that swap reversed timestamps and recompute null or over-limit totals.

    Negative totals are refunds rather than errors, so they are not repaired.
    """
    pickup, dropoff, total = map(F.col, ("pickup_ts", "dropoff_ts", "total_amount"))
    recomputed_total = F.round(sum_of(map(F.col, AMOUNT_COMPONENTS)), 2)
    total_needs_repair = total.isNull() | (total > limits.max_total_amount)
    return [
        Repair(
            "swap_times", dropoff < pickup, {"pickup_ts": dropoff, "dropoff_ts": pickup}
        ),
        Repair("add_up_total", total_needs_repair, {"total_amount": recomputed_total}),
    ]


def quarantine_repairs(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Propose corrected versions of rejected rows, with their lineage, for manual approval."""
    trips_df = read_trips(spark, data_dir)
    proposals_df = propose_repairs(
        trips_df, get_trip_rules(limits), trip_repairs(limits)
    )
    return with_reasons_as_text(
        proposals_df.select(
            *CORE_COLUMNS, *LINEAGE_COLUMNS, "repair", FAILED_RULES_COLUMN
        )
    )
