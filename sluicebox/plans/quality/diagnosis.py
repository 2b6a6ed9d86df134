"""Root cause analysis of rejected rows and what-if analysis of rules and thresholds."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.functions.times import utc_date
from sluicebox.operators.attribution import (
    compare_rule_sets,
    count_reason_combinations,
    compute_rule_removal_impact,
    build_cleaning_waterfall,
)
from sluicebox.operators.segments import find_high_failure_segments
from sluicebox.operators.validation import with_reasons_as_text
from sluicebox.sources.datasets import collect_config_rows, read_table
from sluicebox.trips.layers import with_time_features
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips

SEGMENT_ATTRIBUTES = (
    "vendor_id",
    "payment_type",
    "pickup_zone_id",
    "pickup_date",
    "pickup_hour",
)


def failure_combinations(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Group rejected rows by their full list of failure reasons to show which rules fail together."""
    trips_df = read_trips(spark, data_dir)
    return with_reasons_as_text(
        count_reason_combinations(trips_df, get_trip_rules(limits), "source_file")
    )


def rule_waiver_impact(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Count the rows rejected solely by each rule and report the trusted metrics without it."""
    impact_df = compute_rule_removal_impact(
        read_trips(spark, data_dir),
        get_trip_rules(limits),
        CORE_COLUMNS,
        "total_amount",
    )
    return impact_df.withColumnsRenamed(
        {"records_if_waived": "trips_if_waived", "mean_if_waived": "avg_if_waived"}
    )


def cleaning_waterfall(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Report the row count and mean amount at each cleaning step from raw to trusted."""
    waterfall_df = build_cleaning_waterfall(
        read_trips(spark, data_dir),
        get_trip_rules(limits),
        CORE_COLUMNS,
        "total_amount",
    )
    return waterfall_df.withColumnRenamed("mean_left", "avg_amount_left")


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate rule thresholds by rejected row count and trusted mean amount."""
    rule_sets = {}
    for setting in collect_config_rows(read_table(spark, data_dir, "rule_settings")):
        name = setting.pop("setting_name")
        rule_sets[name] = get_trip_rules(TripLimits(**setting))
    comparison_df = compare_rule_sets(
        read_trips(spark, data_dir), rule_sets, CORE_COLUMNS, "total_amount"
    )
    return comparison_df.toDF(
        "setting_name", "quarantine_rows", "trips_trusted", "avg_trusted"
    )


def failure_root_causes(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Find segments with high failure rates by vendor, payment type, zone, day and hour."""
    trips_df = with_time_features(read_trips(spark, data_dir))
    with_date_df = trips_df.withColumn("pickup_date", utc_date("pickup_ts"))
    return find_high_failure_segments(
        with_date_df, SEGMENT_ATTRIBUTES, get_trip_rules(limits).any_fails
    )
