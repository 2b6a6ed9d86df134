"""Test that quality gates route every row to exactly one published output."""

from sluicebox.plans.order_lines.checks import LINE_QUARANTINE, order_lines_scorecard
from sluicebox.plans.quality.gates import expectation_actions, file_quality_gate
from tests.compare import collect_rows
from tests.tables import add_file, at, trip


def count_rows_per_file(warehouse, view):
    return dict(collect_rows(warehouse.read(view).groupBy("source_file").count()))


def test_gate_holds_entire_load_only_above_ten_percent_invalid(
    spark, warehouse, tmp_path
):
    rows = [trip(source_file="tenth")] * 9 + [trip(source_file="ninth")] * 8
    rows += [trip(source_file=file, total_amount=0) for file in ("tenth", "ninth")]
    add_file(tmp_path, "trips", rows)
    file_quality_gate(spark, str(tmp_path), warehouse)
    assert count_rows_per_file(warehouse, "gate_released") == {"tenth": 9}
    assert count_rows_per_file(warehouse, "gate_quarantine") == {"tenth": 1}
    assert count_rows_per_file(warehouse, "gate_held") == {"ninth": 9}


def test_expectations_warn_drop_or_block(spark, warehouse, tmp_path):
    base_spec = {
        "dimension": "accuracy",
        "check_kind": "at_most",
        "target_column": "total_amount",
    }
    limits = {"warn": 10, "drop": 20, "fail": 30}
    specs = [
        base_spec | {"rule_name": action, "on_fail": action, "high_limit": limit}
        for action, limit in limits.items()
    ]
    amounts = [("a", 5), ("a", 15), ("a", 25), ("b", 6), ("b", 35)]
    add_file(tmp_path, "rule_specs", specs)
    add_file(
        tmp_path, "trips", [trip(source_file=f, total_amount=a) for f, a in amounts]
    )
    expectation_actions(spark, str(tmp_path), warehouse)
    accepted_df = warehouse.read("expectation_kept").select(
        "total_amount", "failed_specs"
    )
    quarantined_df = warehouse.read("expectation_quarantine").select(
        "total_amount", "outcome"
    )
    assert dict(collect_rows(accepted_df)) == {5: [], 15: ["warn"]}
    assert dict(collect_rows(quarantined_df)) == {
        25: "dropped",
        6: "blocked",
        35: "blocked",
    }


def test_invalid_order_lines_are_quarantined_with_failed_rules(
    spark, warehouse, tmp_path
):
    line = {"l_orderkey": 1, "l_extendedprice": 5.0, "l_shipdate": at("1996-01-02")}
    add_file(tmp_path, "orders", [{"o_orderkey": 1, "o_orderdate": at("1996-01-01")}])
    add_file(tmp_path, "lineitem", [line, line | {"l_orderkey": 2, "l_quantity": 51.0}])
    order_lines_scorecard(spark, str(tmp_path), warehouse)
    quarantined_df = warehouse.read(LINE_QUARANTINE).select(
        "l_orderkey", "dq_failed_rules"
    )
    assert collect_rows(quarantined_df) == [(2, ["quantity_in_range", "order_known"])]
