"""Tests for the physical plan properties that drive cost at scale: scans and shuffles."""

import re
from fractions import Fraction

import pytest

from sluicebox import RuleSet
from sluicebox.catalog import discover_jobs
from sluicebox.operators.combine import MAX_BROADCAST_BYTES_CONF
from sluicebox.operators.gates import evaluate_loads, route_by_load
from sluicebox.plans.layers.serving import gold_publish
from sluicebox.plans.layers.stages import GOLD
from sluicebox.session import session_settings
from sluicebox.trips.layers import flag_trips, trusted_trips
from sluicebox.trips.questions import trusted_passengers_by_hour
from sluicebox.trips.rules import get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips
from tests.compare import get_physical_plan


def get_plan_entries(plan, label):
    return re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_waterfall",
        "column_profile",
        "dimension_scorecard",
        "duplicate_report",
        "failure_rate",
        "monthly_amount_impact",
        "monthly_revenue_impact",
        "rule_waiver_impact",
        "threshold_sensitivity",
        "vendor_month_scorecard",
    ],
)
def test_report_reads_only_core_columns_in_single_scan(spark, sample_dir, name):
    plan = get_physical_plan(discover_jobs()[name](spark, sample_dir))
    [schema] = get_plan_entries(plan, "ReadSchema")
    assert tuple(re.findall(r"(\w+):", schema)) == CORE_COLUMNS
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    ("name", "start"),
    [("hourly_passengers_impact", "05-01"), ("view_period_query", "03-10")],
)
def test_period_filter_is_pushed_down_to_every_scan(spark, sample_dir, name, start):
    filters = get_plan_entries(
        get_physical_plan(discover_jobs()[name](spark, sample_dir)), "PushedFilters"
    )
    assert filters and all(
        f"GreaterThanOrEqual(pickup_ts,2023-{start}" in line for line in filters
    )


def test_flagging_avoids_shuffle_and_cleaning_shuffles_once(spark, sample_dir):
    trips = read_trips(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(flag_trips(trips, get_trip_rules()))
    assert get_physical_plan(trusted_trips(trips)).count("hashpartitioning") == 1


def test_month_filter_prunes_gold_partitions(spark, warehouse, odd_dir):
    gold_publish(spark, odd_dir, warehouse)
    plan = get_physical_plan(
        trusted_passengers_by_hour(warehouse.read(GOLD), "2023-05")
    )
    assert "pickup_month" in get_plan_entries(plan, "PartitionFilters")[0]


def test_refund_matching_applies_semi_join_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(discover_jobs()["refund_matching"](spark, sample_dir))
    trip_schema, hash_schema = get_plan_entries(plan, "ReadSchema")
    assert (tuple(re.findall(r"(\w+):", trip_schema)), hash_schema) == (
        CORE_COLUMNS,
        "struct<_hash:bigint>",
    )
    assert plan.index(" Exchange") < plan.index("BroadcastHashJoin LeftSemi")
    assert plan.count("hashpartitioning") == 1


def test_silver_preview_deduplicates_only_earliest_hours(spark, sample_dir):
    plan = get_physical_plan(discover_jobs()["silver_preview"](spark, sample_dir))
    assert "LessThan(pickup_ts,2023-01-01" in get_plan_entries(plan, "PushedFilters")[0]


def test_skewed_load_is_split_when_broadcast_is_disabled(spark):
    settings = {
        MAX_BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS load"
    )
    rules = RuleSet([("not_a_seventh", "validity", "id % 7 != 0")])
    with session_settings(spark, settings):
        gate_results = evaluate_loads(df, rules, ["load"], Fraction(1, 10))
        routed = route_by_load(df, rules, ["load"], gate_results)
        tasks = routed.selectExpr(
            "if(load = 0, spark_partition_id(), NULL) AS task", "destination"
        )
        assert len(tasks.toArrow()["task"].drop_null().unique()) > 4
