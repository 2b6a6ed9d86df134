"""Sketch-based trip reports: distinct counts, quantiles and set membership."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.numbers import is_finite
from sluicebox.functions.times import TimestampLike, day_start, utc_date, within_period
from sluicebox.operators.combine import union_by_name
from sluicebox.operators.dedup import deduplicate
from sluicebox.operators.impact import NAIVE, TRUSTED
from sluicebox.operators.profile import find_frequent_values
from sluicebox.operators.sketches import (
    distinct_sketch,
    build_bloom_filter,
    quantile_sketch,
    build_group_sketches,
    with_bloom_membership,
)
from sluicebox.session import session_settings
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.layers import (
    picked_up_in_period,
    trusted_trips,
    get_valid_trips,
    with_time_features,
)
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS, ROUTE_COLUMNS, read_trips

DAILY_SKETCHES = "daily_trip_sketches"
SEEN_TRIPS_FILTER = "seen_trips_filter"
SORT_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
QUANTILES_PER_MILLE = (10, 250, 500, 750, 990, 999)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct records, amounts and routes per month of raw data, with about 1% error."""
    has_route = F.isnotnull("pickup_zone_id") & F.isnotnull("dropoff_zone_id")
    sketches = {
        "distinct_records": distinct_sketch(CORE_COLUMNS),
        "distinct_amounts": distinct_sketch(
            ["total_amount"], F.isnotnull("total_amount")
        ),
        "distinct_routes": distinct_sketch(ROUTE_COLUMNS, has_route),
    }
    trips = with_time_features(read_trips(spark, data_dir))
    monthly_sketches = build_group_sketches(trips, ["pickup_month"], sketches)
    return monthly_sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketches}
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Estimate monthly amount quantiles for raw and trusted trips.

    The rank error is at most about 0.02% of the month's rows.
    """
    trips = read_trips(spark, data_dir)
    eligible_trips = trips.filter(
        is_finite("total_amount") & picked_up_in_period(limits)
    )
    layers = {
        NAIVE: with_time_features(eligible_trips),
        TRUSTED: trusted_trips(trips, limits),
    }
    amounts = union_by_name(
        df.select(F.lit(layer).alias("layer"), "pickup_month", "total_amount")
        for layer, df in layers.items()
    )
    keys = ["layer", "pickup_month"]
    monthly_sketches = build_group_sketches(
        amounts, keys, {"amounts": quantile_sketch("total_amount")}
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "amounts", F.lit([p / 1000 for p in QUANTILES_PER_MILLE])
    )
    quantile_entries = F.explode(
        F.map_from_arrays(F.lit(list(QUANTILES_PER_MILLE)), quantiles)
    )
    exploded = monthly_sketches.select(
        "*", quantile_entries.alias("per_mille", "amount")
    )
    return exploded.select(*keys, "per_mille", "row_count", "amount")


def daily_trip_sketches(
    bronze: DataFrame, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Compute the valid row count and an HLL sketch of trips (at most 64 KB) per ingestion date."""
    valid_df = get_valid_trips(bronze, limits).withColumn(
        "ingestion_date", utc_date("ingestion_ts")
    )
    daily_sketches = build_group_sketches(
        valid_df,
        ["ingestion_date"],
        {"trips": distinct_sketch(CORE_COLUMNS, precision=16)},
    )
    return daily_sketches.withColumnRenamed("row_count", "valid_rows")


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct trips per ingestion month and cumulatively."""
    month = day_start(F.trunc("ingestion_date", "month")).alias("ingestion_month")
    monthly_sketches = daily_sketches.groupBy(month).agg(
        F.sum("valid_rows").alias("valid_rows"), F.hll_union_agg("trips").alias("trips")
    )
    # The unpartitioned window holds only one sketch per calendar month.
    cumulative_sketch = F.hll_union_agg("trips").over(Window.orderBy("ingestion_month"))
    return monthly_sketches.select(
        "ingestion_month",
        "valid_rows",
        F.hll_sketch_estimate("trips").alias("trips_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("trips_to_date"),
    )


def distinct_trip_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Write daily sketches of trusted trips and roll them up into monthly distinct counts."""
    warehouse = warehouse or Warehouse.scratch(spark, "rollup")
    daily_sketches = daily_trip_sketches(read_trips(spark, data_dir), limits)
    # By default, a task that sees more than 128 days falls back to sort-based aggregation.
    with session_settings(spark, {SORT_FALLBACK_THRESHOLD_CONF: "1024"}):
        stored_sketches = warehouse.replace(DAILY_SKETCHES, daily_sketches)
    return roll_up_sketches(stored_sketches)


def frequent_amounts(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find frequent amounts per vendor, to detect flat fares and stuck meters.

    Amounts have low cardinality, so the counts are exact and cost no more than a sketch.
    """
    finite_df = read_trips(spark, data_dir).filter(is_finite("total_amount"))
    frequent_values = find_frequent_values(
        finite_df, ["vendor_id"], "total_amount", share
    )
    return frequent_values.toDF(
        "vendor_id", "total_amount", "estimated_rows", "vendor_rows"
    )


def resent_trip_screen(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    new_since: TimestampLike = "2023-04-01",
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Flag possible duplicates among new trips using a stored Bloom filter of earlier trips."""
    warehouse = warehouse or Warehouse.scratch(spark, "screen")
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits)
    is_new = within_period("ingestion_ts", new_since, None)
    bloom_filter = warehouse.replace(
        SEEN_TRIPS_FILTER, build_bloom_filter(valid_df.filter(~is_new), CORE_COLUMNS)
    )
    return with_bloom_membership(
        deduplicate(valid_df.filter(is_new), CORE_COLUMNS),
        CORE_COLUMNS,
        bloom_filter,
        "maybe_seen",
    )
