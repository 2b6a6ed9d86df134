"""Streaming jobs that maintain the bronze, quarantine and silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.validation import FAILED_RULES_COLUMN
from sluicebox.plans.incremental.silver import add_to_silver
from sluicebox.plans.layers.stages import (
    BRONZE,
    DELIVERY_PARTITION_COLUMNS,
    QUARANTINE,
    SILVER,
    append_to_bronze,
    list_bronze_files,
)
from sluicebox.sources.landing import uri_to_path, stream_file_paths
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.queries import await_queries, start_foreach_batch
from sluicebox.trips.landing import BRONZE_SCHEMA, MONTHS, LandingZone, read_month
from sluicebox.trips.layers import get_rejected_trips, get_valid_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS, LINEAGE_COLUMNS, stream_trips

ACCEPTED = "accepted"


def start_ingestion_streams(
    landing: LandingZone, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append each month's files to bronze as they land, with exactly-once semantics.

    Each month runs as a separate query, which waits if its delivery has not landed yet. Each file
    is read with its own schema, and a missing column fails that month's query.
    """
    spark = warehouse.spark
    # Create the tables up front so the concurrent monthly queries do not race to create them.
    warehouse.create_if_absent(BRONZE, BRONZE_SCHEMA, DELIVERY_PARTITION_COLUMNS)
    list_bronze_files(warehouse)

    def start_month_stream(month: str) -> StreamingQuery:
        def write_batch(files_df: DataFrame, write_id: str) -> None:
            # Safe to collect: the number of files per micro-batch is bounded.
            if paths := sorted(uri_to_path(uri) for (uri,) in files_df.collect()):
                append_to_bronze(warehouse, read_month(spark, month, paths), write_id)

        file_stream = stream_file_paths(spark, landing.path(month))
        return start_foreach_batch(
            file_stream, warehouse, f"landing-{month}", write_batch, every
        )

    return [start_month_stream(month) for month in landing.months]


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months: tuple[str, ...] = MONTHS,
) -> DataFrame:
    """Stream the monthly files into one bronze table, handling schema drift."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_bronze")
    await_queries(*start_ingestion_streams(LandingZone(data_dir, months), warehouse))
    return warehouse.read(BRONZE).select(*CORE_COLUMNS, "source_month", "ingestion_ts")


def start_routing_stream(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> StreamingQuery:
    """Route valid rows to the accepted table, and quarantine invalid rows with their failed rules.

    If the query stops between the two writes, the retried batch performs only the missing write.
    """

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        warehouse.append(ACCEPTED, get_valid_trips(batch_df, limits), write_id)
        warehouse.append(QUARANTINE, get_rejected_trips(batch_df, limits), write_id)

    return start_foreach_batch(
        trips.select(*CORE_COLUMNS, *LINEAGE_COLUMNS),
        warehouse,
        "routing",
        write_batch,
        every,
    )


def stream_validate_route(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Validate trips as they arrive, and return both accepted and quarantined rows."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_routing")
    await_queries(
        start_routing_stream(stream_trips(spark, data_dir), warehouse, limits=limits)
    )
    accepted_df = warehouse.read(ACCEPTED).withColumns(
        {"destination": F.lit(ACCEPTED), FAILED_RULES_COLUMN: F.lit("")}
    )
    rejected_df = warehouse.read(QUARANTINE).withColumns(
        {
            "destination": F.lit(QUARANTINE),
            FAILED_RULES_COLUMN: F.array_join(FAILED_RULES_COLUMN, ","),
        }
    )
    return accepted_df.unionByName(rejected_df)


def start_silver_stream(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> StreamingQuery:
    """Append the first occurrence of each valid trip to silver.

    Trips are deduplicated against the silver table itself. Spark's streaming deduplication would
    either keep a second copy of every trip in the state store or evict trips past the watermark.
    """

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        add_to_silver(warehouse, batch_df, write_id)

    return start_foreach_batch(
        get_valid_trips(trips, limits).select(*CORE_COLUMNS),
        warehouse,
        SILVER,
        write_batch,
        every,
    )


def stream_silver_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Stream trips into silver, dropping duplicates regardless of how late they arrive."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_silver")
    await_queries(
        start_silver_stream(stream_trips(spark, data_dir), warehouse, limits=limits)
    )
    return warehouse.read(SILVER)
