"""File-level and trip-level upserts that keep only the latest version."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.combine import as_lookup
from sluicebox.operators.dedup import deduplicate_by_max
from sluicebox.plans.incremental.batches import split_by_load_time
from sluicebox.sources.merges import batch_partition_filter, merge_by_key
from sluicebox.sources.scratch import materialize
from sluicebox.sources.warehouse import LAYOUT_SUFFIX, Warehouse
from sluicebox.trips.layers import get_valid_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import (
    CORE_COLUMNS,
    LINEAGE_COLUMNS,
    ROUTE_COLUMNS,
    read_trips,
)

LATEST_LOADS = "bronze_latest"
LATEST_FILES = "bronze_latest_files"
AMENDED_TRIPS = "amended_trips"

BUCKET_COLUMN = f"file{LAYOUT_SUFFIX}"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 10_000_000

# Versions are sorted by these columns, which is fastest with a high-cardinality column first.
TRIP_BUSINESS_KEY = ("pickup_ts", "dropoff_ts", *ROUTE_COLUMNS, "vendor_id")
VERSION_ORDER = ("ingestion_ts", "total_amount", "passenger_count")


def upsert_file_loads(
    warehouse: Warehouse, batch_df: DataFrame, batch_number: int
) -> None:
    """Replace each file's rows with its latest load in the batch, unless existing rows are newer.

    A batch must contain complete loads. New files are permanently assigned to buckets specific to
    their first batch, so they trigger no rewrites and a redelivery rewrites only one bucket. A
    manifest table maps each file to its bucket. The manifest is written first, and a load with the
    same timestamp as its entry is reapplied, so rerunning an interrupted batch completes it.
    """
    loads_df = batch_df.groupBy("source_file").agg(
        F.max("ingestion_ts").alias("ingestion_ts"), F.count("*").alias("row_count")
    )
    observation = Observation()
    loads_df = materialize(
        loads_df.observe(observation, F.sum("row_count").alias("rows"))
    )
    n_buckets = max(MIN_BUCKETS, (observation.get["rows"] or 0) // ROWS_PER_BUCKET)
    new_bucket = F.expr(
        f"concat('{batch_number}-', pmod(xxhash64(source_file), {n_buckets}))"
    )
    loads_df = loads_df.select(*LINEAGE_COLUMNS, new_bucket.alias(BUCKET_COLUMN))

    manifest_df = loads_df.limit(0)
    if warehouse.exists(LATEST_FILES):
        manifest_df = warehouse.read_with_layout(LATEST_FILES)
    pending_df = as_lookup(
        loads_df.join(
            manifest_df.toDF("source_file", "known_ts", "known_bucket"),
            "source_file",
            "left",
        )
        .filter("known_ts IS NULL OR known_ts <= ingestion_ts")
        .select(
            *LINEAGE_COLUMNS,
            F.coalesce("known_bucket", BUCKET_COLUMN).alias(BUCKET_COLUMN),
        )
    )
    warehouse.replace(
        LATEST_FILES,
        manifest_df.join(pending_df, "source_file", "left_anti").union(pending_df),
    )

    incoming_df = batch_df.join(pending_df, list(LINEAGE_COLUMNS)).hint(
        "rebalance", BUCKET_COLUMN
    )
    if not warehouse.exists(LATEST_LOADS):
        warehouse.replace(LATEST_LOADS, incoming_df, partition_by=[BUCKET_COLUMN])
        return
    affected_df = warehouse.read_with_layout(LATEST_LOADS).filter(
        batch_partition_filter(pending_df, BUCKET_COLUMN)
    )
    unchanged_df = affected_df.join(pending_df, "source_file", "left_anti")
    warehouse.replace_partitions(LATEST_LOADS, unchanged_df.unionByName(incoming_df))


def redelivered_file_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert bronze batch by batch, keeping only the latest load of each file."""
    warehouse = warehouse or Warehouse.scratch(spark, "redelivery")
    trips_df = read_trips(spark, data_dir).select(*CORE_COLUMNS, *LINEAGE_COLUMNS)
    for batch_number, batch_df in split_by_load_time(trips_df).items():
        upsert_file_loads(warehouse, batch_df, batch_number)
    return warehouse.read(LATEST_LOADS).select(*trips_df.columns)


def upsert_amendments(
    warehouse: Warehouse, batch_df: DataFrame, limits: TripLimits = STANDARD_LIMITS
) -> None:
    """Upsert the batch's valid trips, rewriting only the affected day partitions.

    The latest version is always kept, so batches can be replayed or applied out of order.
    """
    versions_df = get_valid_trips(batch_df, limits).select(
        *TRIP_BUSINESS_KEY,
        *VERSION_ORDER,
        F.col("ingestion_ts").alias("first_ingestion_ts"),
    )
    merge_by_key(
        warehouse,
        AMENDED_TRIPS,
        versions_df,
        TRIP_BUSINESS_KEY,
        "pickup_ts",
        _get_latest_versions,
    )


def amended_trip_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Upsert bronze batch by batch, keeping only the latest valid version of each trip."""
    warehouse = warehouse or Warehouse.scratch(spark, "amendments")
    for batch_df in split_by_load_time(read_trips(spark, data_dir)).values():
        upsert_amendments(warehouse, batch_df, limits)
    trip_columns = (
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        *ROUTE_COLUMNS,
        "total_amount",
        "passenger_count",
    )
    return warehouse.read(AMENDED_TRIPS).select(
        *trip_columns, "ingestion_ts", "first_ingestion_ts"
    )


def _get_latest_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    first_seen = F.min("first_ingestion_ts").alias("first_ingestion_ts")
    return deduplicate_by_max(
        stored.unionByName(arrived), TRIP_BUSINESS_KEY, VERSION_ORDER, first_seen
    )
