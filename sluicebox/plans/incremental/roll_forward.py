"""Incrementally load a new month into each layer without rereading earlier files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import TimestampLike, month_bounds, now
from sluicebox.operators.combine import union_by_name
from sluicebox.plans.incremental.silver import add_to_silver, refresh_quarantine
from sluicebox.plans.layers import stages
from sluicebox.session import run_concurrently
from sluicebox.sources.scratch import materialize
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.landing import MONTHS, LandingZone
from sluicebox.trips.layers import (
    picked_up_in_period,
    get_rejected_trips,
    get_valid_trips,
)
from sluicebox.trips.questions import BY_MONTH
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS, GOLD_COLUMNS, LINEAGE_COLUMNS

RELEASED_ROWS = "released_rows"


def roll_forward(
    warehouse: Warehouse,
    landing: LandingZone,
    month: str,
    run_ts: TimestampLike | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Load the next month into bronze, quarantine, silver and gold, extending the valid period.

    Early-arriving rows from previous files are released from quarantine. They are persisted before
    being deleted, and each table write is idempotent, so a run can be repeated or restarted at any
    point. Returns a single row of layer metrics as of the end of the run.
    """
    write_id, (start, end) = f"month-{month}", month_bounds(month)
    limits = replace(limits, period_end=end)
    landing_df = replace(landing, months=[month]).read(warehouse.spark, run_ts or now())
    ingested_df = stages.append_to_bronze(warehouse, landing_df, write_id)
    warehouse.append(
        stages.QUARANTINE, get_rejected_trips(ingested_df, limits), write_id
    )
    newly_valid_df = get_valid_trips(warehouse.read(stages.QUARANTINE), limits)
    warehouse.append(
        RELEASED_ROWS, newly_valid_df.select(*CORE_COLUMNS, *LINEAGE_COLUMNS), write_id
    )
    released_df = warehouse.read(RELEASED_ROWS, write_id)

    def publish() -> None:
        valid_df = (
            get_valid_trips(ingested_df, limits)
            .select(*CORE_COLUMNS)
            .union(released_df.select(*CORE_COLUMNS))
        )
        inserted_df = add_to_silver(warehouse, valid_df, write_id)
        warehouse.append(
            stages.GOLD, inserted_df.select(*GOLD_COLUMNS), write_id, BY_MONTH
        )
        stages.publish_gold_view(warehouse)

    in_period = picked_up_in_period(limits)
    run_concurrently(
        warehouse.spark,
        publish,
        lambda: refresh_quarantine(warehouse, limits, in_period),
    )

    late_trips_df = warehouse.read(stages.GOLD, write_id).filter(
        F.col("pickup_month") < start
    )
    layers = (stages.BRONZE, stages.QUARANTINE, stages.GOLD)
    dfs_by_metric = {f"{name}_rows": warehouse.read(name) for name in layers}
    dfs_by_metric |= {"released_rows": released_df, "late_trips": late_trips_df}
    metric_dfs = [
        df.agg(F.count("*").alias(name)) for name, df in dfs_by_metric.items()
    ]
    metric_dfs.append(
        dfs_by_metric["gold_rows"].agg(F.avg("total_amount").alias("avg_trusted"))
    )
    combined_df = union_by_name(metric_dfs, fill_missing=True)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def monthly_roll_forward(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months: tuple[str, ...] = MONTHS,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Load each month in order, extending the valid period, and return the metrics of each run."""
    warehouse = warehouse or Warehouse.scratch(spark, "months")
    reports = []
    for run_number, month in enumerate(months, 1):
        metrics_df = roll_forward(
            warehouse, LandingZone(data_dir), month, limits=limits
        )
        reports.append(
            materialize(metrics_df.select(F.lit(run_number).alias("run_number"), "*"))
        )
    return union_by_name(reports)
