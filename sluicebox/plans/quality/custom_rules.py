"""User-defined checks that extend the built-in rules with specs, conditions or lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.columns import sum_of
from sluicebox.functions.numbers import finite_or_null
from sluicebox.operators.combine import union_by_name
from sluicebox.operators.profile import find_unmatched_values
from sluicebox.operators.rule_specs import read_specs, score_specs
from sluicebox.operators.rules import CONSISTENCY, Rule
from sluicebox.operators.scorecards import summarize_coverage, build_rule_catalog
from sluicebox.sources.datasets import read_table
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import AMOUNT_COMPONENTS, ROUTE_COLUMNS, read_trips


def rule_coverage(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Report the number of built-in and configured rules and the quality dimensions they cover."""
    catalogs = {
        "builtin": build_rule_catalog(spark, get_trip_rules(limits)),
        "configured": read_table(spark, data_dir, "rule_specs"),
    }
    return union_by_name(
        summarize_coverage(catalog_df).select(F.lit(name).alias("rule_set"), "*")
        for name, catalog_df in catalogs.items()
    )


def configured_rules_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips against the configured rule specs and report any invalid specs."""
    specs = read_specs(read_table(spark, data_dir, "rule_specs"))
    return score_specs(read_trips(spark, data_dir), specs)


def components_add_up(tolerance: float = 0.005) -> Rule:
    """Return a rule checking that the total equals the sum of its components within ``tolerance``.

    The condition evaluates to null unless all four values are finite.
    """
    difference = finite_or_null("total_amount") - sum_of(
        map(finite_or_null, AMOUNT_COMPONENTS)
    )
    return Rule("components_add_up", CONSISTENCY, F.abs(difference) <= tolerance)


def amount_component_check(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Report per vendor how many additional rows the ``components_add_up`` rule would reject."""
    rule = components_add_up()
    return (
        read_trips(spark, data_dir)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("total_records"),
            F.count(rule.condition).alias("checked_records"),
            F.count_if(rule.fails).alias("failed_records"),
            F.count_if(rule.fails & get_trip_rules(limits).is_valid).alias(
                "newly_rejected"
            ),
        )
    )


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup and dropoff zone IDs that are missing from the zone lookup table."""
    return find_unmatched_values(
        read_trips(spark, data_dir),
        ROUTE_COLUMNS,
        read_table(spark, data_dir, "zones"),
        "zone_id",
        F.count("*").alias("row_count"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )
