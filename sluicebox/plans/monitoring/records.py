"""Cross-record checks for duplicates, refunds and outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from sluicebox.functions.numbers import cents
from sluicebox.operators.combine import as_lookup
from sluicebox.operators.dedup import trace_duplicates
from sluicebox.operators.near_duplicates import cluster_shifted_records
from sluicebox.operators.profile import profile_cleaning
from sluicebox.operators.quantiles import exact_quantiles
from sluicebox.operators.reversals import count_reversals
from sluicebox.trips.layers import get_valid_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, REFUND_KEY, ROUTE_COLUMNS, read_trips

QUARTILES = {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)}


def column_profile(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Profile the core columns before and after cleaning: nulls, NaN, distinct values and range."""
    return profile_cleaning(
        read_trips(spark, data_dir), get_trip_rules(limits), CORE_COLUMNS
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Trace duplicate trips back to their source files, since silver does not retain lineage."""
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits)
    return trace_duplicates(valid_df, CORE_COLUMNS, "source_file", "ingestion_ts")


def near_duplicate_clusters(
    spark: SparkSession,
    data_dir: str,
    tolerance_seconds: int = 30,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Cluster valid records of the same trip that were resent with slightly shifted timestamps."""
    keys = ["vendor_id", "passenger_count", "total_amount", *ROUTE_COLUMNS]
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits)
    clustered_df = cluster_shifted_records(
        valid_df, keys, "pickup_ts", "dropoff_ts", tolerance_seconds
    )
    return clustered_df.select(
        *CORE_COLUMNS,
        *ROUTE_COLUMNS,
        "cluster_pickup_ts",
        "cluster_dropoff_ts",
        "cluster_size",
    )


def refund_matching(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Match refunds to the charges they reverse, showing which still count as trusted revenue."""
    timestamped_df = read_trips(spark, data_dir).filter(
        "pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"
    )
    return count_reversals(
        timestamped_df, REFUND_KEY, "total_amount", get_trip_rules(limits).is_valid
    )


def route_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    iqr_multiplier: int = 3,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Find valid rows whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their route."""
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits)
    with_route_df = valid_df.dropna(subset=ROUTE_COLUMNS).withColumn(
        "cents", cents("total_amount")
    )
    quartiles_df = as_lookup(
        exact_quantiles(with_route_df, ROUTE_COLUMNS, "cents", QUARTILES)
    )
    return (
        with_route_df.join(quartiles_df, list(ROUTE_COLUMNS))
        .filter(f"cents > q3_cents + {iqr_multiplier} * (q3_cents - q1_cents)")
        .select(*CORE_COLUMNS, *ROUTE_COLUMNS, *QUARTILES)
    )
