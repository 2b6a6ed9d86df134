"""Data-driven calibration of thresholds, weights and rules for trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.models.suggestions import suggest_rules
from sluicebox.operators.iteration import clip_outliers, rake
from sluicebox.sources.scratch import materialize
from sluicebox.trips.layers import (
    picked_up_in_period,
    get_valid_trips,
    with_time_features,
)
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import AMOUNT_COMPONENTS, ROUTE_COLUMNS, read_trips

MONEY_COLUMNS = ("total_amount", *AMOUNT_COMPONENTS)
CODE_COLUMNS = ("vendor_id", "passenger_count", "payment_type", "store_and_fwd_flag")
TIME_COLUMNS = ("pickup_ts", "dropoff_ts", "ingestion_ts")


def clipped_amount_limits(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Derive an amount cap for each pickup zone by iteratively removing outliers."""
    with_zone_df = get_valid_trips(read_trips(spark, data_dir), limits).filter(
        "pickup_zone_id IS NOT NULL"
    )
    return clip_outliers(
        with_zone_df, ["pickup_zone_id"], "total_amount"
    ).withColumnsRenamed(
        {"cuts": "rounds", "mean": "mean_amount", "limit": "amount_limit"}
    )


def trusted_reweighting(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Reweight valid rows to compensate for rejected ones by raking on vendor, hour and zone."""
    margin_columns = ["vendor_id", "pickup_hour", "pickup_zone_id"]
    trips_df = with_time_features(
        read_trips(spark, data_dir).filter(picked_up_in_period(limits))
    )
    cell_counts_df = trips_df.groupBy(*margin_columns).agg(
        F.count("*").alias("row_count"),
        F.count_if(get_trip_rules(limits).is_valid).alias("valid_rows"),
    )
    return rake(
        cell_counts_df.filter("valid_rows > 0"),
        margin_columns,
        "row_count",
        "valid_rows",
    )


def rule_suggestions(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Suggest ranges, allowed values and cross-column rules that nearly all valid records satisfy.

    Each suggestion includes its SQL condition and the number of records it would reject.
    Records are deduplicated first so that repeated values from a stuck meter do not look normal.
    """
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits).drop("source_file")
    dedup_keys = [column for column in valid_df.columns if column != "ingestion_ts"]
    deduplicated_df = materialize(
        valid_df.groupBy(*dedup_keys).agg(F.min("ingestion_ts").alias("ingestion_ts"))
    )
    return suggest_rules(
        deduplicated_df,
        measures=[*MONEY_COLUMNS, "trip_distance"],
        codes=CODE_COLUMNS,
        comparable=[MONEY_COLUMNS, TIME_COLUMNS],
        required=ROUTE_COLUMNS,
    ).orderBy("failed_records", "rule_name")
