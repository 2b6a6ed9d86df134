"""Validation of the ``trips`` table as bronze: rule flags, quarantine, silver and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import now, time_bucket
from sluicebox.operators.dedup import (
    count_rows_per_key,
    count_duplicates,
    duplicate_count_aggregates,
)
from sluicebox.operators.reconcile import reconcile_counts, count_layer_rows
from sluicebox.operators.rules import RuleLike
from sluicebox.operators.validation import FAILED_RULES_COLUMN, with_reasons_as_text
from sluicebox.plans.layers import stages
from sluicebox.sources.datasets import table_path
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.layers import (
    get_rejected_trips,
    trusted_trips,
    get_valid_trips,
    with_time_features,
)
from sluicebox.trips.questions import BY_MONTH
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, TRIPS_SCHEMA, read_trips

# Link the input under a separate name to avoid replacing a bronze table in the same namespace.
INPUT_TRIPS = "input_trips"
PREVIEW_SLOT_SECONDS = 600


def trip_rule_flags(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
    extra_rules: Sequence[RuleLike] = (),
) -> DataFrame:
    """Store every bronze row with a flag per rule, its failure reasons and its overall validity."""
    warehouse = _prepare_input(spark, data_dir, warehouse)
    rules = get_trip_rules(limits) + extra_rules
    return with_reasons_as_text(
        stages.store_flags(warehouse, rules, now(), INPUT_TRIPS)
    )


def silver_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
    extra_rules: Sequence[RuleLike] = (),
) -> DataFrame:
    """Run the full validation, writing the flags, scorecard, quarantine and silver tables."""
    warehouse = _prepare_input(spark, data_dir, warehouse)
    stages.validate(warehouse, get_trip_rules(limits) + extra_rules, now(), INPUT_TRIPS)
    return warehouse.read(stages.SILVER)


def quarantine_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Store every rejected row for audit, with all its failure reasons and its lineage."""
    warehouse = warehouse or Warehouse.scratch(spark, "quarantine")
    rejected_df = get_rejected_trips(read_trips(spark, data_dir), limits)
    return with_reasons_as_text(
        stages.replace_quarantine(warehouse, rejected_df, now())
    )


def quarantine_preview(
    spark: SparkSession,
    data_dir: str,
    num_rows: int = 10,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Return a few arbitrary rejected rows with their amount, passenger count and failure reasons."""
    rejected_df = with_reasons_as_text(
        get_rejected_trips(read_trips(spark, data_dir), limits)
    )
    return rejected_df.select(
        "total_amount", "passenger_count", FAILED_RULES_COLUMN
    ).limit(num_rows)


def silver_preview(
    spark: SparkSession,
    data_dir: str,
    num_rows: int = 5,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Return the earliest trusted trips with their time features.

    Every time bucket with a valid row yields at least one trip, so only the earliest ``num_rows``
    such buckets need to be deduplicated.
    """
    trips_df = read_trips(spark, data_dir)
    bucket = time_bucket("pickup_ts", PREVIEW_SLOT_SECONDS)
    buckets_df = (
        get_valid_trips(trips_df, limits).select(bucket.alias("slot")).distinct()
    )
    last_bucket = max(
        (row.slot for row in buckets_df.orderBy("slot").limit(num_rows).collect()),
        default=0,
    )
    cutoff_ts = F.timestamp_seconds(F.lit((last_bucket + 1) * PREVIEW_SLOT_SECONDS))
    trusted_df = trusted_trips(trips_df.filter(F.col("pickup_ts") < cutoff_ts), limits)
    return trusted_df.orderBy("pickup_ts", *CORE_COLUMNS).limit(num_rows)


def duplicate_report(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Measure uniqueness by counting valid rows before and after deduplication."""
    return count_duplicates(
        get_valid_trips(read_trips(spark, data_dir), limits), CORE_COLUMNS
    )


def layer_counts(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Count the rows in bronze, quarantine and silver."""
    return count_layer_rows(_derive_layers(read_trips(spark, data_dir), limits))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Reconcile monthly bronze row counts against quarantined, duplicate and silver row counts."""
    bronze_df = read_trips(spark, data_dir)
    valid_df = get_valid_trips(bronze_df, limits)
    bronze_by_month, key_counts_by_month, silver_by_month = (
        with_time_features(df).groupBy(*BY_MONTH)
        for df in (
            bronze_df,
            count_rows_per_key(valid_df, CORE_COLUMNS),
            trusted_trips(bronze_df, limits),
        )
    )
    rejected_count = F.count_if(get_trip_rules(limits).any_fails)
    count_dfs = [
        bronze_by_month.agg(
            F.count("*").alias("bronze_rows"), rejected_count.alias("quarantine_rows")
        ),
        key_counts_by_month.agg(*duplicate_count_aggregates()).select(
            *BY_MONTH, "duplicates_removed"
        ),
        silver_by_month.agg(F.count("*").alias("silver_rows")),
    ]
    return reconcile_counts(count_dfs, BY_MONTH)


def _derive_layers(bronze_df: DataFrame, limits: TripLimits) -> dict[str, DataFrame]:
    return {
        stages.BRONZE: bronze_df,
        stages.QUARANTINE: get_rejected_trips(bronze_df, limits),
        stages.SILVER: trusted_trips(bronze_df, limits),
    }


def _prepare_input(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(spark, "validation")
    warehouse.link(INPUT_TRIPS, table_path(data_dir, "trips"), TRIPS_SCHEMA)
    return warehouse
