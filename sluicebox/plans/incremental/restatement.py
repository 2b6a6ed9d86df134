"""Restate a month by replacing its original delivery with a corrected one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import TimestampLike, now
from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.operators.dedup import find_new_keys
from sluicebox.operators.lineage import count_rows_per_source
from sluicebox.plans.layers import stages
from sluicebox.plans.layers.run import RunConfig, build_layers
from sluicebox.session import run_concurrently
from sluicebox.sources.datasets import table_path
from sluicebox.sources.merges import (
    repartition_by_day,
    day_partition_column,
    batch_partition_filter,
    prune_to_batch,
    read_by_day,
)
from sluicebox.sources.scratch import materialize
from sluicebox.sources.warehouse import WRITE_ID, Warehouse
from sluicebox.trips.landing import LandingZone, read_month
from sluicebox.trips.layers import (
    get_rejected_trips,
    get_valid_trips,
    with_time_features,
)
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS

RESTATED_TRIPS = "restated_trips"


def restate_month(
    warehouse: Warehouse,
    month: str,
    delivery_path: str,
    run_ts: TimestampLike | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Replace a month's rows in bronze, quarantine, silver and gold from ``delivery_path``.

    Returns the trips added to or removed from gold, labeled by ``change_kind``. A trip is retained
    if any other file still contains it. Only the affected day partitions of silver and month
    partitions of gold are rewritten. The flagged and history tables still reflect the last
    validation run.

    Bronze is updated last and all other steps are idempotent, so an interrupted restatement is
    safe to rerun.
    """
    run_ts = run_ts or now()
    write_id = f"restated-{month}-{stages.make_run_id(run_ts)}"
    if not warehouse.has_write(stages.BRONZE, write_id):
        bronze_df = warehouse.read(stages.BRONZE)
        in_month = F.col("source_month") == month
        old_df = bronze_df.filter(in_month)
        new_df = read_month(warehouse.spark, month, [delivery_path], run_ts)
        changes_df = _find_changed_trips(
            old_df, new_df, bronze_df.filter(~in_month), limits
        )
        warehouse.append(RESTATED_TRIPS, changes_df, write_id)
        changes_df = with_time_features(warehouse.read(RESTATED_TRIPS, write_id))
        files_df = as_lookup(
            old_df.select("source_file").union(new_df.select("source_file")).distinct()
        )

        def replace_trips(
            table: str, table_changes_df: DataFrame, partition_column: str
        ) -> None:
            changed_keys_df, added_df = as_lookup(
                changes_df.select(*CORE_COLUMNS)
            ), table_changes_df.filter("change_kind = 'added'")
            added_df = added_df.drop("change_kind").withColumn(
                WRITE_ID, F.lit(write_id)
            )

            def apply_changes(existing_df: DataFrame) -> DataFrame:
                unchanged_df = join_null_safe(
                    existing_df, changed_keys_df, CORE_COLUMNS, "left_anti"
                )
                return unchanged_df.unionByName(added_df, allowMissingColumns=True)

            warehouse.rewrite(
                table,
                apply_changes,
                batch_partition_filter(table_changes_df, partition_column),
            )

        def replace_file_rows(table: str, replacement_df: DataFrame) -> None:
            prior_writes_df = warehouse.read_with_layout(table).filter(
                F.col(WRITE_ID) != write_id
            )
            partition_filter = batch_partition_filter(
                prior_writes_df.join(files_df, "source_file", "semi"), WRITE_ID
            )
            warehouse.rewrite(
                table,
                lambda df: df.join(files_df, "source_file", "anti"),
                partition_filter,
            )
            warehouse.append(table, replacement_df, write_id)

        read_by_day(warehouse, stages.SILVER, "pickup_ts")
        changes_by_day_df = repartition_by_day(changes_df, "pickup_ts")
        run_concurrently(
            warehouse.spark,
            lambda: replace_trips(
                stages.SILVER, changes_by_day_df, day_partition_column("pickup_ts")
            ),
            lambda: replace_trips(stages.GOLD, changes_df, "pickup_month"),
            lambda: replace_file_rows(
                stages.QUARANTINE, get_rejected_trips(new_df, limits)
            ),
            lambda: replace_file_rows(
                stages.BRONZE_SOURCES, count_rows_per_source(new_df)
            ),
        )
        tagged_df = new_df.withColumn(WRITE_ID, F.lit(write_id))
        warehouse.replace_partitions(stages.BRONZE, tagged_df, in_month)
    return warehouse.read(RESTATED_TRIPS, write_id)


def corrected_month_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    month: str = "2023-03",
    delivery: str = "landing_corrected",
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Restate one month from a corrected delivery and return the resulting changes to gold.

    If gold does not exist, the layers are first built from the monthly files.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "restatement")
    if not warehouse.exists(stages.GOLD):
        config = RunConfig(LandingZone(data_dir), limits, silver_by_day=True)
        build_layers(warehouse, config, stop_after=stages.GOLD_VIEW)
    return restate_month(
        warehouse, month, table_path(data_dir, delivery), limits=limits
    )


def _find_changed_trips(
    old_df: DataFrame, new_df: DataFrame, other_months_df: DataFrame, limits: TripLimits
) -> DataFrame:
    """Return valid trips that appear in exactly one of the two deliveries and in no other file."""
    removed_df, added_df = (
        get_valid_trips(df, limits).select(*CORE_COLUMNS, F.lit(kind).alias("kind"))
        for df, kind in ((old_df, "removed"), (new_df, "added"))
    )
    grouped_trips = removed_df.union(added_df).groupBy(*CORE_COLUMNS)
    change_kinds_df = grouped_trips.agg(
        F.min("kind").alias("kind"), F.max("kind").alias("other_kind")
    )
    diff_df = materialize(
        change_kinds_df.filter("kind = other_kind").drop("other_kind")
    )
    pruned_df = prune_to_batch(other_months_df, diff_df, "pickup_ts", CORE_COLUMNS)
    return find_new_keys(
        diff_df, pruned_df, CORE_COLUMNS, F.min("kind").alias("change_kind")
    )
