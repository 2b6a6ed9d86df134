"""Restartable end-to-end pipeline from the monthly files to the gold view and its reports."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import TimestampLike, instant, now
from sluicebox.operators.reconcile import count_layer_rows
from sluicebox.operators.rules import RuleLike, RuleSet
from sluicebox.plans.layers import stages
from sluicebox.session import run_concurrently
from sluicebox.sources.scratch import materialize
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.landing import MONTHS, LandingZone
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules

LAYERS = (
    stages.BRONZE,
    stages.FLAGGED,
    stages.QUARANTINE,
    stages.SILVER,
    stages.GOLD,
    stages.HISTORY,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Pipeline run configuration. ``run_ts`` identifies the run; reuse it to resume that run."""

    landing: LandingZone
    limits: TripLimits = STANDARD_LIMITS
    run_ts: TimestampLike = field(default_factory=now)
    extra_rules: Sequence[RuleLike] = ()
    silver_by_day: bool = False

    def describe(self) -> str:
        """Serialize the inputs, limits and rules to a string that is stable across sessions."""
        period = {
            bound: instant(getattr(self.limits, bound))
            for bound in ("period_start", "period_end")
        }
        max_amount = float(self.limits.max_total_amount)
        limits = replace(self.limits, **period, max_total_amount=max_amount)
        # Strip the numeric suffixes of lambda variables in conditions, as they vary by session.
        rules = (
            re.sub(r"\b([xyz])_\d+\b", r"\1", repr(rule))
            for rule in RuleSet(self.extra_rules)
        )
        paths = sorted(map(self.landing.path, self.landing.months))
        return "\n".join([*paths, repr(limits), *rules])


def build_layers(
    warehouse: Warehouse, config: RunConfig, stop_after: str | None = None
) -> DataFrame:
    """Build the layers in order and return the reconciliation table, or ``stop_after`` if set.

    A table is tagged with the run ID only once it is fully written. A restarted run skips stages
    already tagged with its ID and resumes from the first incomplete one. A run with a new timestamp
    overwrites every layer and appends one scorecard to the history. Restarting with different
    months, limits or rules raises an error, as they would be inconsistent with completed stages.
    """
    stage_groups = _plan_stage_groups(warehouse, config)
    stage_names = [table for group in stage_groups for table in group]
    if stop_after is not None and stop_after not in stage_names:
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(stage_names)}"
        )
    selected_stages = (
        stage_names[: stage_names.index(stop_after) + 1] if stop_after else stage_names
    )
    run_id = stages.make_run_id(config.run_ts)
    resuming = True
    original_settings = warehouse.first_known(run_id, config.describe())
    if original_settings != config.describe():
        raise ValueError(
            f"take a new run time; {run_id} began with other settings:\n{original_settings}"
        )
    for group in stage_groups:
        pending = [table for table in group if table in selected_stages]
        if resuming:
            pending = [
                table
                for table in pending
                if not _is_stage_complete(warehouse, table, run_id)
            ]
            resuming = set(pending) <= {stages.GOLD_VIEW}
        if pending:
            log.info("building %s", ", ".join(pending))
            run_concurrently(warehouse.spark, *(group[table] for table in pending))
    return warehouse.read(stop_after or stages.RECONCILIATION)


def landing_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months: tuple[str, ...] = MONTHS,
    limits: TripLimits = STANDARD_LIMITS,
    run_ts: TimestampLike | None = None,
) -> DataFrame:
    """Build every layer from the monthly files and return a single-row count reconciliation."""
    config = RunConfig(LandingZone(data_dir, months), limits, run_ts or now())
    return build_layers(warehouse or Warehouse.scratch(spark, "layers"), config)


def landing_to_gold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery in a scratch namespace: stop a run, resume it, then do a full rerun.

    Returns each layer's row count after each run. Only the history table should grow.
    """
    warehouse = Warehouse.scratch(spark, "restart")
    first_config = RunConfig(LandingZone(data_dir))
    second_config = replace(
        first_config, run_ts=instant(first_config.run_ts) + timedelta(seconds=1)
    )
    build_layers(warehouse, first_config, stop_after=stages.HISTORY)

    def build_and_count(run_number: int, config: RunConfig) -> DataFrame:
        build_layers(warehouse, config, stop_after=stages.GOLD_VIEW)
        counts_df = materialize(
            count_layer_rows({name: warehouse.read(name) for name in LAYERS})
        )
        return counts_df.select(F.lit(run_number).alias("run_number"), "*")

    return build_and_count(1, first_config).union(build_and_count(2, second_config))


def _plan_stage_groups(
    warehouse: Warehouse, config: RunConfig
) -> list[dict[str, Callable[[], object]]]:
    """Return groups of stages keyed by output table. Stages depend only on earlier groups."""
    rules = get_trip_rules(config.limits) + config.extra_rules
    run_ts = config.run_ts
    last_month = max(config.landing.months)
    return [
        {stages.BRONZE: lambda: stages.store_bronze(warehouse, config.landing, run_ts)},
        {
            stages.BRONZE_SOURCES: lambda: stages.store_source_counts(warehouse),
            stages.FLAGGED: lambda: stages.store_flags(warehouse, rules, run_ts),
        },
        {
            stages.HISTORY: lambda: stages.store_scorecard(warehouse, rules, run_ts),
            stages.QUARANTINE: lambda: stages.store_quarantine(warehouse, run_ts),
            stages.SILVER: lambda: stages.store_silver(
                warehouse, run_ts, config.silver_by_day
            ),
        },
        {stages.GOLD: lambda: stages.store_gold(warehouse, run_ts)},
        {stages.GOLD_VIEW: lambda: stages.publish_gold_view(warehouse)},
        {
            stages.RECONCILIATION: lambda: stages.store_reconciliation(
                warehouse, run_ts
            ),
            stages.AMOUNT_IMPACT: lambda: stages.store_amount_impact(warehouse, run_ts),
            stages.PASSENGER_IMPACT: lambda: stages.store_passenger_impact(
                warehouse, last_month, run_ts
            ),
        },
    ]


def _is_stage_complete(warehouse: Warehouse, table: str, run_id: str) -> bool:
    if table == stages.GOLD_VIEW:
        # Always recreate the view: it stores no data and the catalog may not outlive a session.
        return False
    if table == stages.HISTORY:
        return warehouse.has_write(table, run_id)
    outputs = [table, stages.DUPLICATE_REPORT] if table == stages.SILVER else [table]
    return all(warehouse.replaced_by(output) == run_id for output in outputs)
