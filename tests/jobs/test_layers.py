"""Tests that a pipeline run writes every layer and can resume from any stage."""

from dataclasses import replace

import pytest

from sluicebox import Rule, TripLimits, Warehouse
from sluicebox.crosscheck import load_crosscheck_sql
from sluicebox.operators.validation import with_reasons_as_text
from sluicebox.plans.layers import stages
from sluicebox.plans.layers.run import RunConfig, build_layers
from sluicebox.plans.layers.serving import gold_publish
from sluicebox.plans.layers.single_stage import STAGE_INPUTS, run_stage
from sluicebox.plans.layers.validation import (
    duplicate_report,
    quarantine_trips,
    silver_build,
    trip_rule_flags,
)
from sluicebox.plans.quality.scorecards import quality_scorecard
from sluicebox.sources.scratch import make_unique_name
from sluicebox.streaming.layers import stream_silver_dedup
from sluicebox.trips.landing import LandingZone
from tests.compare import answer, assert_same_rows, collect_rows, run_sql
from tests.tables import add_file, as_published, at, trip

BALANCED_RECONCILIATION = [(4, 4, 1, 1, 2, 2, 2, 11, True)]


@pytest.fixture
def landing(tmp_path):
    """Create a two-month landing zone with one trip duplicated across files and one refund."""
    duplicate = trip("2023-05-01 00:10", total_amount=10)
    refund = duplicate | {"total_amount": -10}
    other = trip("2023-05-02", total_amount=30, passenger_count=2)
    add_file(tmp_path, "landing_2023_04", [as_published(duplicate)])
    add_file(
        tmp_path,
        "landing_2023_05",
        [as_published(row) for row in (duplicate, refund, other)],
    )
    return LandingZone(str(tmp_path), ["2023-04", "2023-05"])


def test_run_builds_amount_and_passenger_impact_reports(warehouse, landing):
    assert (
        collect_rows(build_layers(warehouse, RunConfig(landing)))
        == BALANCED_RECONCILIATION
    )
    amounts = collect_rows(warehouse.read(stages.AMOUNT_IMPACT))
    assert amounts == [(at("2023-05-01"), 10.0, 20.0, 100.0, 4, 2)]
    assert collect_rows(warehouse.read(stages.PASSENGER_IMPACT)) == [(0, 1.25, 1.5)]


def test_run_applies_custom_limits_and_rules(warehouse, landing):
    extra_rules = [Rule("shared_ride", "validity", "passenger_count > 1")]
    config = RunConfig(
        landing, TripLimits(max_total_amount=20.0), extra_rules=extra_rules
    )
    assert collect_rows(build_layers(warehouse, config)) == [
        (4, 4, 4, 0, 0, 0, 0, 12, True)
    ]


def test_restart_in_new_catalog_does_not_rewrite_completed_stages(
    spark, warehouse, landing
):
    config = RunConfig(landing)
    tables = [
        stages.BRONZE,
        stages.HISTORY,
        stages.QUARANTINE,
        stages.SILVER,
        stages.GOLD,
    ]
    for stage in (*tables, None):
        new_warehouse = Warehouse(
            spark, make_unique_name("restarted"), warehouse.location
        )
        result = build_layers(new_warehouse, config, stop_after=stage)
    assert collect_rows(result) == BALANCED_RECONCILIATION
    assert not any(new_warehouse.superseded_folders(table) for table in tables)


def test_stage_is_rerun_after_failure_between_table_writes(
    warehouse, landing, stop_before
):
    config = RunConfig(landing)
    with stop_before("replace", stages.DUPLICATE_REPORT):
        build_layers(warehouse, config)
    assert collect_rows(build_layers(warehouse, config)) == BALANCED_RECONCILIATION


def test_restart_with_different_config_raises(warehouse, landing):
    config = RunConfig(
        landing, extra_rules=[("short", "validity", "trip_duration_sec < 9000")]
    )
    build_layers(warehouse, config, stop_after=stages.BRONZE)
    overrides = [
        {"limits": TripLimits(max_total_amount=100.0)},
        {"landing": replace(landing, months=["2023-05"])},
        {"extra_rules": [("short", "validity", "trip_duration_sec < 10")]},
    ]
    for override in overrides:
        with pytest.raises(ValueError, match="other settings"):
            build_layers(warehouse, replace(config, **override))


def test_validating_data_dir_leaves_bronze_unchanged(
    spark, warehouse, landing, odd_dir
):
    build_layers(warehouse, RunConfig(landing), stop_after=stages.BRONZE)
    trip_rule_flags(spark, odd_dir, warehouse)
    assert warehouse.read(stages.BRONZE).count() == 4


def test_streamed_silver_is_published_and_analysed_as_is(
    spark, warehouse, landing, tmp_path
):
    bronze = build_layers(warehouse, RunConfig(landing), stop_after=stages.BRONZE)
    bronze.write.parquet(str(tmp_path / "trips.parquet"))
    silver_files = stream_silver_dedup(spark, str(tmp_path), warehouse).inputFiles()
    for stage in ("publish", "analyse"):
        run_stage(warehouse, stage)
    assert warehouse.read(stages.SILVER).inputFiles() == silver_files
    assert warehouse.read(stages.GOLD_VIEW).count() == 2
    amounts = collect_rows(warehouse.read(stages.AMOUNT_IMPACT))
    assert amounts == [(at("2023-05-01"), 10.0, 20.0, 100.0, 4, 2)]
    assert collect_rows(warehouse.read(stages.PASSENGER_IMPACT)) == [(0, 1.25, 1.5)]


@pytest.mark.parametrize("stage", STAGE_INPUTS)
def test_stage_with_missing_input_raises_without_writing(warehouse, stage):
    with pytest.raises(LookupError, match=STAGE_INPUTS[stage][0]):
        run_stage(warehouse, stage)
    assert warehouse.tables() == []


def test_reconciliation_detects_missing_silver_row(warehouse, landing):
    config = RunConfig(landing)
    build_layers(warehouse, config, stop_after=stages.GOLD_VIEW)
    warehouse.replace(stages.SILVER, warehouse.read(stages.SILVER).limit(1))
    assert not stages.store_reconciliation(warehouse, config.run_ts).first().balanced


def test_silver_build_writes_scorecard_quarantine_and_duplicate_report(
    spark, warehouse, odd_dir
):
    silver_build(spark, odd_dir, warehouse)
    outputs_by_job = {
        quality_scorecard: warehouse.read(stages.HISTORY).drop("run_ts"),
        quarantine_trips: with_reasons_as_text(warehouse.read(stages.QUARANTINE)),
        duplicate_report: warehouse.read(stages.DUPLICATE_REPORT),
    }
    for job, df in outputs_by_job.items():
        assert_same_rows(df, run_sql(odd_dir, load_crosscheck_sql(job)))


def test_gold_view_contains_trusted_trips(spark, warehouse, odd_dir):
    gold_publish(spark, odd_dir, warehouse)
    assert_same_rows(warehouse.read(stages.GOLD_VIEW), answer(odd_dir, "FROM silver"))
