"""Incrementally load trips into silver from a new batch or from quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.validation import FAILED_RULES_COLUMN, rejected_rows
from sluicebox.plans.layers.stages import QUARANTINE, SILVER
from sluicebox.session import run_concurrently
from sluicebox.sources.merges import insert_missing, store_by_day
from sluicebox.sources.scratch import materialize, make_unique_name
from sluicebox.sources.warehouse import WRITE_ID, Warehouse
from sluicebox.trips.layers import (
    get_rejected_trips,
    time_features,
    trusted_trips,
    get_valid_trips,
)
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips

RELAXED_LIMITS = TripLimits(
    max_total_amount=5000.0, min_passengers=0, max_passengers=9, max_trip_hours=72
)


def add_to_silver(
    warehouse: Warehouse, valid_df: DataFrame, write_id: str, *lineage_columns: Column
) -> DataFrame:
    """Insert the trips in ``valid_df`` that are not yet in silver and return the inserted rows.

    ``lineage_columns`` are extra columns to write and may be aggregates over each trip's rows.
    """
    features = [feature.alias(name) for name, feature in time_features().items()]
    return insert_missing(
        warehouse,
        SILVER,
        valid_df,
        keys=CORE_COLUMNS,
        time_key="pickup_ts",
        write_id=write_id,
        columns=[*features, *lineage_columns],
    )


def merge_batch(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_number: int,
    limits: TripLimits = STANDARD_LIMITS,
) -> None:
    """Validate one bronze batch, quarantine its invalid rows, and add its new trips to silver.

    The merge is insert-only and idempotent: redelivering or restarting a batch adds no duplicates.
    """
    write_id = f"batch-{batch_number}"
    lineage_columns = [
        F.lit(batch_number).alias("batch_number"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
    ]
    run_concurrently(
        batch_df.sparkSession,
        lambda: warehouse.append(
            QUARANTINE, get_rejected_trips(batch_df, limits), write_id
        ),
        lambda: add_to_silver(
            warehouse, get_valid_trips(batch_df, limits), write_id, *lineage_columns
        ),
    )


def release_from_quarantine(warehouse: Warehouse, limits: TripLimits) -> DataFrame:
    """Revalidate quarantined rows against relaxed limits and move those that pass into silver.

    Returns the released trips. Silver is written before quarantine is updated, so an interrupted
    run loses no data and can be completed by rerunning it.
    """
    lineage_columns = [
        F.count("*").alias("released_rows"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
    ]
    valid_df = get_valid_trips(warehouse.read(QUARANTINE), limits)
    released_df = materialize(valid_df.groupBy(*CORE_COLUMNS).agg(*lineage_columns))
    add_to_silver(
        warehouse, released_df.select(*CORE_COLUMNS), make_unique_name("replay")
    )
    refresh_quarantine(warehouse, limits)
    return released_df


def refresh_quarantine(
    warehouse: Warehouse, limits: TripLimits, candidate_filter: Column | str = "true"
) -> None:
    """Drop quarantined rows that are valid under ``limits`` and update the others' failure reasons.

    Only batches containing a row whose reasons changed are rewritten. ``candidate_filter``
    restricts which rows are checked for such changes.
    """
    rules = get_trip_rules(limits)
    quarantine_df = warehouse.read_with_layout(QUARANTINE)
    changed_df = quarantine_df.filter(candidate_filter).filter(
        rules.reasons != F.col(FAILED_RULES_COLUMN)
    )
    write_ids = [
        write_id for (write_id,) in changed_df.select(WRITE_ID).distinct().collect()
    ]
    if write_ids:
        partition_filter = F.col(WRITE_ID).isin(write_ids)
        warehouse.rewrite(
            QUARANTINE, lambda df: rejected_rows(df, rules), partition_filter
        )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
    relaxed_limits: TripLimits = RELAXED_LIMITS,
) -> DataFrame:
    """Build silver and quarantine with ``limits``, then release rows that pass relaxed limits."""
    warehouse = warehouse or Warehouse.scratch(spark, "replay")
    trips_df = read_trips(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store_by_day(
            warehouse, SILVER, trusted_trips(trips_df, limits), "pickup_ts", "built"
        ),
        lambda: warehouse.replace(
            QUARANTINE, get_rejected_trips(trips_df, limits), appendable=True
        ),
    )
    return release_from_quarantine(warehouse, relaxed_limits)
