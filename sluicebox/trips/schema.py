"""Schema, column groups and readers for trip records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from sluicebox.operators.validation import FAILED_RULES_COLUMN
from sluicebox.sources.datasets import (
    FILES_PER_BATCH,
    read_table,
    stream_files,
    table_path,
)

TRIPS_SCHEMA = (
    StructType()
    .add("vendor_id", LongType())
    .add("passenger_count", DoubleType())
    .add("total_amount", DoubleType())
    .add("pickup_ts", TimestampType())
    .add("dropoff_ts", TimestampType())
    .add("pickup_zone_id", LongType())
    .add("dropoff_zone_id", LongType())
    .add("trip_distance", DoubleType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra_amount", DoubleType())
    .add("tip_amount", DoubleType())
    .add("store_and_fwd_flag", StringType())
    .add("source_file", StringType())
    .add("ingestion_ts", TimestampType())
)

# Trips have no ID, so these five columns form the deduplication key.
CORE_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "total_amount",
    "pickup_ts",
    "dropoff_ts",
)
CORE_SCHEMA = StructType([TRIPS_SCHEMA[name] for name in CORE_COLUMNS])

LINEAGE_COLUMNS = ("source_file", "ingestion_ts")
ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")
AMOUNT_COMPONENTS = ("fare_amount", "extra_amount", "tip_amount")
REFUND_KEY = ("vendor_id", "pickup_ts", "dropoff_ts")
QUARANTINE_COLUMNS = (*CORE_COLUMNS, FAILED_RULES_COLUMN, *LINEAGE_COLUMNS)
GOLD_COLUMNS = (*CORE_COLUMNS, "pickup_month", "pickup_hour", "trip_duration_min")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``trips`` table from a data directory as typed, uncleaned rows with lineage."""
    return read_table(spark, data_dir, "trips", TRIPS_SCHEMA)


def stream_trips(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the ``trips`` table as a stream that picks up new files as they arrive."""
    return stream_files(
        spark, table_path(data_dir, "trips"), TRIPS_SCHEMA, files_per_batch
    )
