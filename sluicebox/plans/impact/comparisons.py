"""Metrics on the raw ``trips`` table, the trusted trips derived from it, or both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.dedup import deduplicate
from sluicebox.operators.impact import compare_in_cube, compare_layers
from sluicebox.operators.reversals import with_reversal_flag
from sluicebox.sources.datasets import read_table
from sluicebox.trips import questions
from sluicebox.trips.layers import trusted_trips, get_valid_trips, with_time_features
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS, REFUND_KEY, read_trips

OCCUPANCY_MONTH = "2023-05"


def monthly_amount_impact(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Compare the raw and trusted mean amount per month, including the percentage change."""
    return questions.compute_amount_impact(read_trips(spark, data_dir), limits)


def monthly_amount_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw mean amount per month, including out-of-period and null months."""
    return questions.naive_amount_by_month(read_trips(spark, data_dir)).orderBy(
        "pickup_month"
    )


def monthly_amount_trusted(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Return the mean amount and count of trusted trips per month."""
    trusted = trusted_trips(read_trips(spark, data_dir), limits)
    return questions.trusted_amount_by_month(trusted).orderBy("pickup_month")


def monthly_revenue_impact(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Compare raw and trusted total revenue per month, including the percentage change."""
    return questions.compute_revenue_impact(read_trips(spark, data_dir), limits)


def monthly_net_revenue(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Return monthly trusted revenue with and without fully refunded trips.

    Validation rejects a refund but keeps its charge, so trusted revenue alone is overstated.
    """
    trips = read_trips(spark, data_dir)
    trusted = trusted_trips(trips, limits)
    flagged = with_reversal_flag(trusted, trips, REFUND_KEY, "total_amount", "refunded")
    monthly_totals = flagged.groupBy("pickup_month").agg(
        F.expr("count(*) AS trips_trusted"),
        F.expr("count_if(refunded) AS trips_refunded"),
        F.expr("round(sum(total_amount), 2) AS revenue_trusted"),
        F.expr("round(sum(if(refunded, 0, total_amount)), 2) AS revenue_net"),
    )
    return monthly_totals.orderBy("pickup_month")


def hourly_passengers_impact(
    spark: SparkSession,
    data_dir: str,
    month: str = OCCUPANCY_MONTH,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Compare the raw and trusted mean passenger count by hour of day for one month."""
    trips = read_trips(spark, data_dir)
    return questions.compare_passengers_by_hour(
        trips, trusted_trips(trips, limits), month
    )


def hourly_passengers_naive(
    spark: SparkSession, data_dir: str, month: str = OCCUPANCY_MONTH
) -> DataFrame:
    """Return the raw mean passenger count by hour of day for one month."""
    trips = read_trips(spark, data_dir)
    return questions.naive_passengers_by_hour(trips, month).orderBy("pickup_hour")


def hourly_passengers_trusted(
    spark: SparkSession,
    data_dir: str,
    month: str = OCCUPANCY_MONTH,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Return the trusted mean passenger count by hour of day for one month."""
    trusted = trusted_trips(read_trips(spark, data_dir), limits)
    return questions.trusted_passengers_by_hour(trusted, month).orderBy("pickup_hour")


def zone_amount_impact(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Compare the raw and trusted mean amount per pickup zone.

    A trip reported from two zones counts once in each.
    """
    trips = read_trips(spark, data_dir)
    zone_key = "pickup_zone_id"
    trusted = deduplicate(get_valid_trips(trips, limits), [*CORE_COLUMNS, zone_key])
    measures = {"avg": F.avg("total_amount"), "trips": F.count("*")}
    metrics = compare_layers(trips, trusted, [zone_key], measures)
    zones = read_table(spark, data_dir, "zones").withColumnRenamed("zone_id", zone_key)
    enriched = metrics.join(zones, zone_key, "left")
    return enriched.select(zone_key, "zone_name", "district", *metrics.columns[1:])


def impact_cube(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Build a cube of raw and trusted metrics by vendor, month and hour, including totals."""
    trips = read_trips(spark, data_dir)
    return compare_in_cube(
        with_time_features(trips),
        trusted_trips(trips, limits),
        keys={"vendor_id": "v", "pickup_month": "m", "pickup_hour": "h"},
        count_name="trips",
        means={"avg": "total_amount", "avg_pass": "passenger_count"},
    )
