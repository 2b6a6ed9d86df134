"""Run a single validation, publishing or analysis stage on a namespace's existing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import TimestampLike, month_bounds, now, within_period
from sluicebox.operators.combine import union_by_name
from sluicebox.operators.rules import RuleLike
from sluicebox.plans.incremental.batches import BATCH_CUTOFFS
from sluicebox.plans.incremental.silver import add_to_silver
from sluicebox.plans.layers import stages
from sluicebox.session import run_concurrently
from sluicebox.sources.datasets import from_rows
from sluicebox.sources.scratch import materialize, make_scratch_path, make_unique_name
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.landing import MONTHS, LandingZone
from sluicebox.trips.layers import get_last_month, get_valid_trips, with_time_features
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, LINEAGE_COLUMNS, read_trips

# Input tables required by each stage.
STAGE_INPUTS = {
    "validate": (stages.BRONZE,),
    "publish": (stages.SILVER,),
    "analyse": (stages.BRONZE, stages.GOLD),
}


def run_stage(
    warehouse: Warehouse,
    stage: str,
    limits: TripLimits = STANDARD_LIMITS,
    run_ts: TimestampLike | None = None,
    extra_rules: Sequence[RuleLike] = (),
) -> None:
    """Run one stage on existing tables written by any job, modifying only that stage's outputs.

    * ``validate`` rebuilds flagged, quarantine and silver from bronze, and records the scorecard.
    * ``publish`` rebuilds gold and its view from silver.
    * ``analyse`` writes the raw vs. trusted amount and passenger reports. The passenger report
      covers the last month of the period.

    Raises ``LookupError`` before writing anything if an input table is missing.
    """
    if stage not in STAGE_INPUTS:
        raise ValueError(
            f"unknown stage {stage!r}; the stages are {', '.join(STAGE_INPUTS)}"
        )
    if missing := [
        table for table in STAGE_INPUTS[stage] if not warehouse.exists(table)
    ]:
        raise LookupError(
            f"cannot {stage}: {warehouse.namespace} has no {' or '.join(missing)}"
        )
    stage_ts = run_ts or now()
    if stage == "validate":
        stages.validate(warehouse, get_trip_rules(limits) + extra_rules, stage_ts)
    elif stage == "publish":
        stages.store_gold(warehouse, stage_ts)
        stages.publish_gold_view(warehouse)
    else:
        run_concurrently(
            warehouse.spark,
            lambda: stages.store_amount_impact(warehouse, stage_ts),
            lambda: stages.store_passenger_impact(
                warehouse, get_last_month(limits), stage_ts
            ),
        )


def stored_stage_runs(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[TimestampLike, TimestampLike] = BATCH_CUTOFFS,
    months: tuple[str, ...] = MONTHS,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Run individual stages as loads arrive and return layer metrics after each of three phases.

    Phase 1 loads bronze, then validates and publishes. Phase 2 appends to bronze and only
    validates. Phase 3 merges the remaining trips directly into silver and only publishes.
    """
    warehouse = Warehouse.scratch(spark, "stages")
    trips_df = read_trips(spark, data_dir).select(*CORE_COLUMNS, *LINEAGE_COLUMNS)

    def get_batch(start: TimestampLike | None, end: TimestampLike | None) -> DataFrame:
        return trips_df.filter(within_period("ingestion_ts", start, end))

    def run_phase(phase: int, *stage_names: str) -> DataFrame:
        for stage in stage_names:
            run_stage(warehouse, stage, limits)
        metrics_df = _summarize_layers_by_month(warehouse, months)
        return materialize(metrics_df.select(F.lit(phase).alias("phase"), "*"))

    warehouse.append(stages.BRONZE, get_batch(None, cutoffs[0]), "first")
    phase1_df = run_phase(1, "validate", "publish")
    warehouse.append(stages.BRONZE, get_batch(*cutoffs), "second")
    phase2_df = run_phase(2, "validate")
    add_to_silver(
        warehouse, get_valid_trips(get_batch(cutoffs[1], None), limits), "third"
    )
    return union_by_name([phase1_df, phase2_df, run_phase(3, "publish")])


def catalog_namespace_runs(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Build the monthly and feed datasets in separate catalog schemas and count rows per layer."""
    catalog = catalog or spark.catalog.currentCatalog()
    locations = {
        dataset: (
            f"{catalog}.{make_unique_name(dataset)}",
            make_scratch_path(spark, dataset),
        )
        for dataset in ("monthly", "feeds")
    }

    def build_dataset(dataset: str) -> None:
        warehouse = Warehouse(spark, *locations[dataset])
        if dataset == "monthly":
            stages.store_bronze(warehouse, LandingZone(data_dir), now())
        else:
            warehouse.replace(
                stages.BRONZE,
                read_trips(spark, data_dir).select(*CORE_COLUMNS, *LINEAGE_COLUMNS),
            )
        for stage in ("validate", "publish"):
            run_stage(warehouse, stage, limits)

    run_concurrently(
        spark, lambda: build_dataset("monthly"), lambda: build_dataset("feeds")
    )
    tables = (
        stages.BRONZE,
        stages.FLAGGED,
        stages.QUARANTINE,
        stages.SILVER,
        stages.GOLD,
    )
    layers = {table: table for table in (*tables, stages.HISTORY)} | {
        "view": stages.GOLD_VIEW
    }
    count_sql = "SELECT :dataset AS dataset, :layer AS layer, count(*) AS row_count FROM IDENTIFIER(:t)"
    warehouses = {
        dataset: Warehouse(spark, *location) for dataset, location in locations.items()
    }
    return union_by_name(
        spark.sql(
            count_sql,
            {"dataset": dataset, "layer": layer, "t": warehouse.qualified(table)},
        )
        for dataset, warehouse in warehouses.items()
        for layer, table in layers.items()
    )


def _summarize_layers_by_month(
    warehouse: Warehouse, months: Sequence[str]
) -> DataFrame:
    """Return monthly row counts per layer and the average total amount in bronze and gold."""
    layers = (stages.BRONZE, stages.SILVER, stages.GOLD)
    combined_df = union_by_name(
        with_time_features(warehouse.read(layer)).select(
            "pickup_month", "total_amount", F.lit(layer).alias("layer")
        )
        for layer in layers
    )
    metrics_df = combined_df.groupBy("pickup_month").agg(
        *(
            F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")
            for layer in layers
        ),
        F.expr(
            f"avg(total_amount) FILTER (WHERE layer = '{stages.BRONZE}') AS avg_naive"
        ),
        F.expr(
            f"avg(total_amount) FILTER (WHERE layer = '{stages.GOLD}') AS avg_trusted"
        ),
    )
    month_starts = [month_bounds(month)[:1] for month in months]
    calendar_df = from_rows(warehouse.spark, month_starts, "pickup_month timestamp")
    return calendar_df.join(metrics_df, "pickup_month", "left").fillna(
        0, [f"{layer}_rows" for layer in layers]
    )
