"""Backfill individual month partitions of the gold table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.columns import any_of
from sluicebox.functions.times import TimestampLike, month_bounds, within_period
from sluicebox.plans.layers.stages import GOLD
from sluicebox.sources.scratch import materialize
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.layers import trusted_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import read_trips


def rebuild_months(
    warehouse: Warehouse,
    bronze: DataFrame,
    months: Sequence[str],
    limits: TripLimits = STANDARD_LIMITS,
) -> None:
    """Overwrite the given pickup months in gold from bronze. No other month is read or written."""
    periods = [month_bounds(month) for month in months]
    if periods:
        backfill_df = bronze.filter(
            any_of(within_period("pickup_ts", *period) for period in periods)
        )
        partition_filter = F.col("pickup_month").isin([start for start, _ in periods])
        warehouse.replace_partitions(
            GOLD, trusted_trips(backfill_df, limits), partition_filter
        )


def gold_month_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_before: TimestampLike = "2023-04-01",
    months: tuple[str, ...] = ("2023-02", "2023-03"),
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Build gold up to an ingestion cutoff, then backfill ``months`` with late-arriving rows."""
    warehouse = warehouse or Warehouse.scratch(spark, "backfill")
    trips = read_trips(spark, data_dir)
    initial_load = trusted_trips(
        trips.filter(within_period("ingestion_ts", None, built_before)), limits
    )
    gold = warehouse.replace(GOLD, initial_load, partition_by=["pickup_month"])
    counts_before = materialize(
        gold.groupBy("pickup_month").agg(F.count("*").alias("trips_before"))
    )
    rebuild_months(warehouse, trips, months, limits)
    totals_after = (
        warehouse.read(GOLD)
        .groupBy("pickup_month")
        .agg(
            F.expr("count(*) AS trips_after"),
            F.expr("round(sum(total_amount), 2) AS revenue"),
        )
    )
    return totals_after.join(counts_before, "pickup_month", "left").selectExpr(
        "pickup_month",
        "coalesce(trips_before, 0) AS trips_before",
        "trips_after",
        "revenue AS revenue_after",
    )
