"""Pipeline stages that build the layers. Stages exchange data only through stored tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluicebox.functions.times import TimestampLike, instant
from sluicebox.operators.conform import with_run_timestamp
from sluicebox.operators.dedup import count_rows_per_key, duplicate_count_aggregates
from sluicebox.operators.lineage import count_rows_per_source
from sluicebox.operators.reconcile import reconcile
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.scorecards import scorecard
from sluicebox.operators.validation import IS_VALID_COLUMN
from sluicebox.session import run_concurrently
from sluicebox.sources import merges
from sluicebox.sources.datasets import from_rows
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips import questions
from sluicebox.trips.landing import LandingZone
from sluicebox.trips.layers import flag_trips, with_time_features
from sluicebox.trips.schema import CORE_COLUMNS, GOLD_COLUMNS, QUARANTINE_COLUMNS

BRONZE = "bronze"
BRONZE_SOURCES = "bronze_sources"
FLAGGED = "flagged"
HISTORY = "history"
QUARANTINE = "quarantine"
SILVER = "silver"
DUPLICATE_REPORT = "duplicate_report"
GOLD = "gold"
GOLD_VIEW = "trusted_trips"
RECONCILIATION = "reconciliation"
AMOUNT_IMPACT = "monthly_amount_impact"
PASSENGER_IMPACT = "hourly_passengers_impact"

DELIVERY_PARTITION_COLUMNS = ("source_month",)

log = logging.getLogger(__name__)


def make_run_id(run_ts: TimestampLike) -> str:
    """Return the write ID used to mark the tables a run has finished writing."""
    return f"run-{instant(run_ts):%Y%m%dT%H%M%S.%f}"


def store_bronze(
    warehouse: Warehouse, landing: LandingZone, run_ts: TimestampLike
) -> DataFrame:
    """Overwrite bronze with all conformed landing zone rows, partitioned by source month."""
    conformed_df = landing.read(warehouse.spark, run_ts)
    bronze_df = warehouse.replace(
        BRONZE,
        conformed_df,
        partition_by=DELIVERY_PARTITION_COLUMNS,
        write_id=make_run_id(run_ts),
        appendable=True,
    )
    return bronze_df.select(*conformed_df.columns)


def store_source_counts(warehouse: Warehouse) -> DataFrame:
    """Write bronze row counts per source file to a table, since there may be many files."""
    counts_df = count_rows_per_source(warehouse.read(BRONZE))
    write_id = warehouse.last_write(BRONZE)
    return warehouse.replace(
        BRONZE_SOURCES, counts_df, write_id=write_id, appendable=True
    )


def append_to_bronze(warehouse: Warehouse, df: DataFrame, write_id: str) -> DataFrame:
    """Idempotently append conformed rows to bronze, record their files and return the stored rows."""
    if warehouse.exists(BRONZE):
        list_bronze_files(warehouse)
    warehouse.append(BRONZE, df, write_id, DELIVERY_PARTITION_COLUMNS)
    appended_df = warehouse.read(BRONZE, write_id)
    warehouse.append(BRONZE_SOURCES, count_rows_per_source(appended_df), write_id)
    return appended_df


def list_bronze_files(warehouse: Warehouse) -> DataFrame:
    """Return one row per source file in bronze.

    Bronze is scanned only to recover a write that was interrupted before recording its files.
    """
    last_write_id = warehouse.last_write(BRONZE)
    if not warehouse.has_write(BRONZE_SOURCES, last_write_id):
        if warehouse.exists(BRONZE_SOURCES) and last_write_id != warehouse.replaced_by(
            BRONZE
        ):
            warehouse.append(
                BRONZE_SOURCES,
                count_rows_per_source(warehouse.read(BRONZE, last_write_id)),
                last_write_id,
            )
        else:
            store_source_counts(warehouse)
    return warehouse.read(BRONZE_SOURCES)


def store_flags(
    warehouse: Warehouse,
    rules: RuleSet,
    run_ts: TimestampLike,
    source_table: str = BRONZE,
) -> DataFrame:
    """Evaluate the rules once and store the results for the scorecard, quarantine and silver."""
    flagged_df = flag_trips(warehouse.read(source_table), rules)
    return warehouse.replace(FLAGGED, flagged_df, write_id=make_run_id(run_ts))


def record_scorecard(
    warehouse: Warehouse, scorecard_df: DataFrame, run_ts: TimestampLike
) -> DataFrame:
    """Append a scorecard to the history once per run timestamp and return that run's stored rows."""
    warehouse.append(
        HISTORY, with_run_timestamp(scorecard_df, "run_ts", run_ts), make_run_id(run_ts)
    )
    return warehouse.read(HISTORY, make_run_id(run_ts))


def store_scorecard(
    warehouse: Warehouse, rules: RuleSet, run_ts: TimestampLike
) -> DataFrame:
    """Compute the scorecard for the flagged table and append it to the history."""
    scorecard_df = scorecard(warehouse.read(FLAGGED), rules.on_flags, digits=4)
    return record_scorecard(warehouse, scorecard_df, run_ts)


def store_quarantine(warehouse: Warehouse, run_ts: TimestampLike) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows from the flagged table."""
    rejected_df = (
        warehouse.read(FLAGGED)
        .filter(f"NOT {IS_VALID_COLUMN}")
        .select(*QUARANTINE_COLUMNS)
    )
    return replace_quarantine(warehouse, rejected_df, run_ts)


def replace_quarantine(
    warehouse: Warehouse, rejected_df: DataFrame, run_ts: TimestampLike
) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows and log the row count."""
    observation = Observation()
    observed_df = rejected_df.observe(observation, F.expr("count(1) AS rows"))
    quarantine_df = warehouse.replace(
        QUARANTINE, observed_df, write_id=make_run_id(run_ts), appendable=True
    )
    log.info("quarantined %(rows)d rows", observation.get)
    return quarantine_df


def store_silver(
    warehouse: Warehouse, run_ts: TimestampLike, partition_by_day: bool = False
) -> DataFrame:
    """Overwrite silver with the flagged table's deduplicated valid trips and report duplicates.

    Duplicates are counted during the deduplication shuffle, so the report needs no extra shuffle.
    ``partition_by_day`` partitions silver for merges up front; otherwise the first merge does so.
    """
    observation = Observation()
    write_id = make_run_id(run_ts)
    key_counts_df = count_rows_per_key(
        warehouse.read(FLAGGED).filter(IS_VALID_COLUMN), CORE_COLUMNS
    )
    partition_columns = (
        [merges.day_partition_column("pickup_ts")] if partition_by_day else []
    )
    prepared_df = (
        merges.repartition_by_day(key_counts_df, "pickup_ts")
        if partition_by_day
        else key_counts_df
    )
    trips_df = with_time_features(
        prepared_df.observe(observation, *duplicate_count_aggregates()).select(
            *CORE_COLUMNS, *partition_columns
        )
    )
    silver_df = warehouse.replace(
        SILVER,
        trips_df,
        partition_by=partition_columns,
        write_id=write_id,
        appendable=True,
    )
    metrics = observation.get
    log.info("%(rows_before)d valid rows became %(rows_after)d trips", metrics)
    schema = ", ".join(f"{name} bigint" for name in metrics)
    report_df = from_rows(warehouse.spark, [tuple(metrics.values())], schema)
    warehouse.replace(DUPLICATE_REPORT, report_df, write_id=write_id)
    return silver_df


def validate(
    warehouse: Warehouse,
    rules: RuleSet,
    run_ts: TimestampLike,
    source_table: str = BRONZE,
) -> None:
    """Flag a stored table, then write the scorecard, quarantine and silver from the flags."""
    store_flags(warehouse, rules, run_ts, source_table)
    run_concurrently(
        warehouse.spark,
        lambda: store_scorecard(warehouse, rules, run_ts),
        lambda: store_quarantine(warehouse, run_ts),
        lambda: store_silver(warehouse, run_ts),
    )


def store_gold(warehouse: Warehouse, run_ts: TimestampLike) -> DataFrame:
    """Overwrite gold with the consumer-facing columns of silver, partitioned by month."""
    gold_df = warehouse.read(SILVER).select(*GOLD_COLUMNS)
    return warehouse.replace(
        GOLD,
        gold_df,
        partition_by=questions.BY_MONTH,
        write_id=make_run_id(run_ts),
        appendable=True,
    )


def publish_gold_view(warehouse: Warehouse) -> str:
    """Create or replace the SQL view over gold and return its qualified name."""
    warehouse.publish_view(GOLD_VIEW, GOLD, GOLD_COLUMNS)
    return warehouse.qualified(GOLD_VIEW)


def store_reconciliation(warehouse: Warehouse, run_ts: TimestampLike) -> DataFrame:
    """Reconcile the row counts of the stored layers against bronze and store the result."""
    layers = {
        name: warehouse.read(name)
        for name in (BRONZE, FLAGGED, QUARANTINE, SILVER, GOLD)
    }
    layers |= {"view": warehouse.read(GOLD_VIEW), HISTORY: warehouse.read(HISTORY)}
    counts_df = reconcile(layers, warehouse.read(DUPLICATE_REPORT))
    return warehouse.replace(RECONCILIATION, counts_df, write_id=make_run_id(run_ts))


def store_amount_impact(warehouse: Warehouse, run_ts: TimestampLike) -> DataFrame:
    """Store the mean amount per month for bronze and gold."""
    comparison_df = questions.compare_amount_by_month(
        warehouse.read(BRONZE), warehouse.read(GOLD)
    )
    return warehouse.replace(AMOUNT_IMPACT, comparison_df, write_id=make_run_id(run_ts))


def store_passenger_impact(
    warehouse: Warehouse, month: str, run_ts: TimestampLike
) -> DataFrame:
    """Store the mean passenger count per hour of day in ``month`` for bronze and gold."""
    comparison_df = questions.compare_passengers_by_hour(
        warehouse.read(BRONZE), warehouse.read(GOLD), month
    )
    return warehouse.replace(
        PASSENGER_IMPACT, comparison_df, write_id=make_run_id(run_ts)
    )
