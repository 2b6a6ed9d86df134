"""Audit landing files against the data ingested into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import utc_date
from sluicebox.operators.conform import plan_column_actions
from sluicebox.operators.lineage import (
    count_rows_per_source,
    diff_loads,
    find_missing_or_changed_files,
    find_pending_files,
)
from sluicebox.sources.datasets import from_rows, read_table, table_path
from sluicebox.sources.landing import group_files_by_schema
from sluicebox.trips.landing import MONTHS, COLUMN_RENAMES, LandingZone
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, CORE_SCHEMA, read_trips

DRIFT_SCHEMA = """
    landing_table string, column_name string, column_position int,
    source_type string, target_type string, treatment string
"""


def landing_manifest(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = MONTHS
) -> DataFrame:
    """List the monthly landing files with their sizes and modification times."""
    return LandingZone(data_dir, months).files(spark).drop("source_month")


def schema_drift_report(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = MONTHS
) -> DataFrame:
    """Report which columns of each landing table are kept, cast, dropped or missing on ingest."""
    landing = LandingZone(data_dir, months)
    tables = [*map(landing.table_name, landing.months), "landing_text"]
    report_rows = []
    for table in tables:
        schemas = [
            schema
            for schema, _ in group_files_by_schema(spark, [table_path(data_dir, table)])
        ]
        report_rows += [
            (table, *action)
            for action in plan_column_actions(schemas, CORE_SCHEMA, COLUMN_RENAMES)
        ]
    return from_rows(spark, report_rows, DRIFT_SCHEMA)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Parquet files in the landing zone that have no ingested rows."""
    listing_df = read_table(spark, data_dir, "file_listing")
    parquet_files_df = listing_df.filter(F.col("file_path").endswith(".parquet"))
    return find_pending_files(parquet_files_df, read_trips(spark, data_dir))


def rows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per source file."""
    return count_rows_per_source(read_trips(spark, data_dir)).orderBy("source_file")


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze source files that are missing or were modified after their last load."""
    listing_df = read_table(spark, data_dir, "file_listing")
    return find_missing_or_changed_files(listing_df, read_trips(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows kept, added and removed by each redelivery of a file."""
    return diff_loads(read_trips(spark, data_dir), CORE_COLUMNS)


def file_month_leakage(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Count rows by the month in the file name and the pickup month, flagging mismatches."""
    pickup_month = F.trunc(utc_date("pickup_ts"), "month").alias("month")
    file_counts_df = (
        read_trips(spark, data_dir)
        .groupBy("source_file", pickup_month)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(get_trip_rules(limits).is_valid).alias("valid"),
        )
    )
    # Aggregate first so the path regex runs once per file and month instead of once per row.
    month_counts_df = file_counts_df.groupBy(
        F.regexp_substr("source_file", F.lit("[0-9]{4}-[0-9]{2}")).alias("file_month"),
        F.substring_index(F.col("month").cast("string"), "-", 2).alias("trip_month"),
    ).agg(F.sum("rows").alias("row_count"), F.sum("valid").alias("valid_rows"))
    return month_counts_df.withColumn("misplaced", F.expr("file_month != trip_month"))
