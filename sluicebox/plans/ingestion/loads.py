"""Load landing files into bronze."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import now
from sluicebox.operators.combine import union_by_name
from sluicebox.operators.conform import BAD_COLUMNS, ORIGINAL_TEXT, conform_text
from sluicebox.operators.lineage import find_pending_files
from sluicebox.operators.reconcile import compare_checksums
from sluicebox.operators.validation import with_reasons_as_text
from sluicebox.plans.layers.stages import (
    BRONZE,
    append_to_bronze,
    list_bronze_files,
    store_bronze,
    store_source_counts,
)
from sluicebox.sources.datasets import read_table
from sluicebox.sources.landing import uri_to_path
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.landing import MONTHS, COLUMN_RENAMES, LandingZone, read_month
from sluicebox.trips.schema import CORE_COLUMNS, CORE_SCHEMA

TEXT_DELIVERY = "text_delivery"
TEXT_ACCEPTED = "text_accepted"
TEXT_QUARANTINE = "text_quarantine"


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months: tuple[str, ...] = MONTHS,
) -> DataFrame:
    """Load monthly files with schema drift into one bronze table with a fixed schema and lineage.

    No rows are filtered out. A missing month or column raises an error and leaves bronze unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "bronze")
    bronze_df = store_bronze(warehouse, LandingZone(data_dir, months), now())
    store_source_counts(warehouse)
    return bronze_df


def bronze_content_check(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months: tuple[str, ...] = MONTHS,
) -> DataFrame:
    """Reconcile bronze against the landing files by comparing checksums for each month.

    Row counts alone would miss a file republished with corrected values. If bronze does not exist,
    it is loaded first.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "bronze")
    landing = LandingZone(data_dir, months)
    if not warehouse.exists(BRONZE):
        store_bronze(warehouse, landing, now())
    tables = {"landed": landing.read(spark), BRONZE: warehouse.read(BRONZE)}
    return compare_checksums(tables, CORE_COLUMNS, by=["source_month"])


def load_new_files(
    warehouse: Warehouse, landing: LandingZone, load_number: int
) -> None:
    """Append the landing files that have no rows in bronze yet.

    New files are detected from bronze's source file table rather than by scanning its rows. Each
    load is atomic, so an interrupted load is safe to rerun.
    """
    pending_df = landing.files(warehouse.spark)
    if warehouse.exists(BRONZE):
        pending_df = find_pending_files(pending_df, list_bronze_files(warehouse))
    # Spark needs a list of paths to plan a scan, so collect only the new file paths to the driver.
    paths_by_month: dict[str, list[str]] = {}
    for month, uri in sorted(pending_df.select("source_month", "file_path").collect()):
        paths_by_month.setdefault(month, []).append(uri_to_path(uri))
    if paths_by_month:
        new_df = union_by_name(
            read_month(warehouse.spark, month, paths_by_month[month])
            for month in paths_by_month
        )
        tagged_df = new_df.withColumn("load_number", F.lit(load_number))
        paths_hash = hashlib.sha256(repr(paths_by_month).encode()).hexdigest()[:16]
        append_to_bronze(warehouse, tagged_df, f"load-{load_number}-{paths_hash}")


def incremental_landing_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months_per_load: tuple[tuple[str, ...], ...] = (MONTHS[:3], MONTHS, MONTHS),
) -> DataFrame:
    """Run a series of incremental loads, each appending only the files not yet in bronze."""
    warehouse = warehouse or Warehouse.scratch(spark, "loads")
    for load_number, months in enumerate(months_per_load, 1):
        load_new_files(warehouse, LandingZone(data_dir, months), load_number)
    return warehouse.read(BRONZE).select(*CORE_COLUMNS, "source_month", "load_number")


def text_delivery_conform(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast a text delivery to the core schema, recording unparseable columns instead of failing.

    Parsed rows are published as a view; malformed rows are quarantined with their original text.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "text")
    conformed_df = conform_text(
        read_table(spark, data_dir, "landing_text"), CORE_SCHEMA, COLUMN_RENAMES
    )
    readable_as = F.when(F.size(BAD_COLUMNS) == 0, "trip").otherwise("text")
    classified_df = conformed_df.withColumn("readable_as", readable_as)
    stored_df = warehouse.replace(
        TEXT_DELIVERY, classified_df, partition_by=["readable_as"]
    )
    warehouse.publish_view(
        TEXT_ACCEPTED, TEXT_DELIVERY, CORE_COLUMNS, "readable_as = 'trip'"
    )
    warehouse.publish_view(
        TEXT_QUARANTINE,
        TEXT_DELIVERY,
        [ORIGINAL_TEXT, BAD_COLUMNS],
        "readable_as = 'text'",
    )
    return with_reasons_as_text(
        stored_df.select(*CORE_COLUMNS, BAD_COLUMNS), BAD_COLUMNS
    )
