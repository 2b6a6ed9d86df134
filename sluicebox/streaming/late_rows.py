"""Capture rows that arrive after their reporting period has closed.

A load's watermark is the latest pickup time of any earlier load, minus a grace period. Unlike a
Spark watermark, it is stored in a table, advances by load time instead of micro-batch, ignores
pickups later than their own load time, and never drops rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.times import DAY_SECONDS, MICROS_PER_SECOND
from sluicebox.operators.combine import as_lookup
from sluicebox.operators.ordered import with_preceding_max
from sluicebox.sources.merges import prune_to_batch
from sluicebox.sources.warehouse import WRITE_ID, Warehouse
from sluicebox.streaming.queries import (
    await_queries,
    get_previous_write_id,
    start_foreach_batch,
)
from sluicebox.trips.schema import (
    CORE_COLUMNS,
    LINEAGE_COLUMNS,
    read_trips,
    stream_trips,
)

LOAD_PARTS = "load_parts"
NEWEST_LOAD = "newest_load"
LATE_ROWS = "late_rows"

GRACE_DAYS = 14

# A load partition is the set of rows from one load in one data file of the trips table.
PARTITION_KEYS = ["ingestion_ts", "stored_in"]


def start_late_rows_stream(
    data_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> StreamingQuery:
    """Stream the trips table and copy late rows, with their lineage, to a side table.

    Loads normally arrive in order, so a micro-batch needs only the stored watermark of the latest
    load. An out-of-order load can advance the watermarks of later loads. Only those loads are
    reread from the table, so the result is independent of arrival order.
    """
    spark = warehouse.spark

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        warehouse.append(LOAD_PARTS, _parts(batch_df), write_id)
        partitions_df = warehouse.read(LOAD_PARTS, write_id)
        previous_id = get_previous_write_id(write_id)
        previous_load_df = (
            warehouse.read(NEWEST_LOAD, previous_id) if previous_id else None
        )
        is_out_of_order = previous_load_df is not None and _has_out_of_order_load(
            partitions_df, previous_load_df
        )
        if is_out_of_order:
            partitions_df = warehouse.read(LOAD_PARTS)
        elif previous_load_df is not None:
            partitions_df = partitions_df.unionByName(
                _newest_load_as_partitions(previous_load_df), allowMissingColumns=True
            )
        watermarks_df = as_lookup(_with_watermarks(partitions_df, grace_days))
        latest_load_df = watermarks_df.orderBy(F.desc("ingestion_ts")).limit(1)
        warehouse.append(NEWEST_LOAD, latest_load_df, write_id)
        late_df = _filter_late_rows(batch_df.join(watermarks_df, "ingestion_ts"))
        if is_out_of_order:
            prior_partitions_df = warehouse.read_with_layout(LOAD_PARTS).filter(
                F.col(WRITE_ID) != write_id
            )
            changed_df = _find_changed_watermarks(
                prior_partitions_df, watermarks_df, grace_days
            )
            late_df = late_df.union(
                _find_newly_late_rows(
                    _with_file_path(read_trips(spark, data_dir)), changed_df
                )
            )
        warehouse.append(LATE_ROWS, late_df, write_id)

    trips = _with_file_path(stream_trips(spark, data_dir))
    return start_foreach_batch(trips, warehouse, LATE_ROWS, write_batch, every)


def count_late_rows_per_load(
    warehouse: Warehouse, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return the watermark, row count and late row count for each load processed so far."""
    late_counts_df = (
        warehouse.read(LATE_ROWS)
        .groupBy("ingestion_ts")
        .agg(F.count("*").alias("late_rows"))
    )
    watermarks_df = _with_watermarks(warehouse.read(LOAD_PARTS), grace_days)
    loads_df = watermarks_df.select("ingestion_ts", "closed_before", "row_count")
    return loads_df.join(late_counts_df, "ingestion_ts", "left").fillna(
        0, ["late_rows"]
    )


def stream_late_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy late-arriving rows to a side table and return their counts per load."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_late")
    await_queries(start_late_rows_stream(data_dir, warehouse))
    return count_late_rows_per_load(warehouse)


def _with_file_path(trips: DataFrame) -> DataFrame:
    return trips.select(
        *CORE_COLUMNS, *LINEAGE_COLUMNS, F.col("_metadata.file_path").alias("stored_in")
    )


def _parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("row_count"),
        F.expr(
            "max(pickup_ts) FILTER (WHERE pickup_ts <= ingestion_ts) AS latest_pickup"
        ),
    )


def _has_out_of_order_load(partitions_df: DataFrame, latest_load_df: DataFrame) -> bool:
    """Return whether any partition belongs to a load older than the latest one processed."""
    load_times_df = partitions_df.unionByName(
        latest_load_df.selectExpr("ingestion_ts AS newest"), allowMissingColumns=True
    )
    return bool(load_times_df.agg(F.min("ingestion_ts") < F.max("newest")).first()[0])


def _newest_load_as_partitions(latest_load_df: DataFrame) -> DataFrame:
    """Return a null-timestamp partition row for all earlier loads, plus one for the latest load."""
    return latest_load_df.selectExpr(
        "stack(2, NULL, reached, ingestion_ts, latest_pickup) AS (ingestion_ts, latest_pickup)"
    )


def _with_watermarks(partitions_df: DataFrame, grace_days: int) -> DataFrame:
    loads_df = partitions_df.groupBy("ingestion_ts").agg(
        F.sum("row_count").alias("row_count"),
        F.max("latest_pickup").alias("latest_pickup"),
    )
    preceding_max_df = with_preceding_max(
        loads_df, "ingestion_ts", "latest_pickup", "reached"
    )
    grace_micros = grace_days * DAY_SECONDS * MICROS_PER_SECOND
    watermark = F.timestamp_micros(F.unix_micros("reached") - grace_micros).alias(
        "closed_before"
    )
    return preceding_max_df.select("*", watermark)


def _filter_late_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("pickup_ts < closed_before").select(
        *CORE_COLUMNS, *LINEAGE_COLUMNS
    )


def _find_changed_watermarks(
    prior_partitions_df: DataFrame, watermarks_df: DataFrame, grace_days: int
) -> DataFrame:
    """Return partitions from prior batches whose watermark changed, with the old and new values."""
    prior_watermarks_df = _with_watermarks(prior_partitions_df, grace_days)
    changed_df = (
        prior_watermarks_df.selectExpr(
            "ingestion_ts", "closed_before AS was_closed_before"
        )
        .join(watermarks_df, "ingestion_ts")
        .filter("closed_before IS DISTINCT FROM was_closed_before")
    )
    return as_lookup(
        prior_partitions_df.select(*PARTITION_KEYS).join(changed_df, "ingestion_ts")
    )


def _find_newly_late_rows(trips: DataFrame, changed_df: DataFrame) -> DataFrame:
    affected_df = prune_to_batch(trips, changed_df, "ingestion_ts").join(
        changed_df, PARTITION_KEYS
    )
    return _filter_late_rows(
        affected_df.filter(
            "was_closed_before IS NULL OR pickup_ts >= was_closed_before"
        )
    )
