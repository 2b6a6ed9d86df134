"""Boundary tests for each job's thresholds, using small inputs and hand-computed results."""

from datetime import date, timedelta
from math import nan

import pytest

from sluicebox.catalog import discover_jobs
from tests.compare import collect_rows
from tests.tables import add_file, at, trip


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, rows, table="trips"):
        add_file(tmp_path, table, rows)
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_job


def make_trips_with_failures(num_rows, num_invalid, *args, **columns):
    return [
        trip(*args, **columns, total_amount=n - num_invalid + 1)
        for n in range(num_rows)
    ]


def test_drift_compares_trusted_trips_of_adjacent_months(result):
    amounts_by_month = {
        "01": [10, 20, 30, 30],
        "02": [10, 40, -5],
        "04": [10],
        "05": [10],
    }
    rows = [
        trip(f"2023-{m}-05", total_amount=a)
        for m, amounts in amounts_by_month.items()
        for a in amounts
    ]
    assert sorted(collect_rows(result("amount_drift", rows))) == [
        (1, at("2023-02-01"), 2, 3, 0.5),
        (1, at("2023-05-01"), 1, 1, 0.0),
    ]


def test_daily_alert_fires_only_above_twice_trailing_seven_day_rate(result):
    failures_by_day = {"01": 1, "08": 2, "09": 5, "17": 9}
    rows = [
        row
        for day, n in failures_by_day.items()
        for row in make_trips_with_failures(10, n, f"2023-01-{day}")
    ]
    daily_stats = {
        row[0]: row[1:] for row in collect_rows(result("daily_failure_trend", rows))
    }
    assert len(daily_stats) == 151
    assert daily_stats[date(2023, 1, 1)] == (10, 1, 10.0, None, False)
    assert daily_stats[date(2023, 1, 2)] == (0, 0, None, 10.0, False)
    assert daily_stats[date(2023, 1, 8)] == (10, 2, 20.0, 10.0, False)
    assert daily_stats[date(2023, 1, 9)] == (10, 5, 50.0, 20.0, True)
    assert daily_stats[date(2023, 1, 17)] == (10, 9, 90.0, None, False)


def test_regression_requires_ten_failures_and_over_triple_five_run_baseline(result):
    failures_by_rule = {
        "exactly thrice": [10, 30],
        "above thrice": [10, 31],
        "too few": [1, 9],
        "old spike": [900, 2, 2, 2, 2, 2, 10],
    }
    rows = [
        {
            "rule_name": rule,
            "failed_records": failed_records,
            "total_records": 1000,
            "run_ts": at("2023-01-01") + timedelta(run_index),
        }
        for rule, failure_counts in failures_by_rule.items()
        for run_index, failed_records in enumerate(failure_counts)
    ]
    assert sorted(collect_rows(result("history_regressions", rows, "dq_history"))) == [
        ("above thrice", at("2023-01-02"), 31, 1000, 3.1, 1.0),
        ("old spike", at("2023-01-07"), 10, 1000, 1.0, 0.2),
    ]


def test_root_cause_requires_five_invalid_rows_and_lift_of_two(result):
    counts_by_zone = {1: (10, 5), 2: (11, 5), 3: (4, 4), 4: (31, 0)}
    rows = [
        row
        for zone, n in counts_by_zone.items()
        for row in make_trips_with_failures(*n, pickup_zone_id=zone)
    ]
    causes_df = result("failure_root_causes", rows)
    metrics_df = causes_df.select("pickup_zone_id", "row_count", "invalid_rows", "lift")
    # Expect the zone alone, combined with one of the four other columns, and with two of them.
    assert collect_rows(metrics_df) == [(1, 10, 5, 2.0)] * (1 + 4 + 6)


def test_file_loads_are_compared_as_multisets(result):
    loads = {
        "02": [5, 5, 5, nan, None, 7],
        "03": [5, 5, nan, None, 8],
        "04": [5, 5, nan, None, 8],
    }
    rows = [
        trip(total_amount=amount, ingestion_ts=at(f"2023-03-{day}"), source_file="a")
        for day, amounts in loads.items()
        for amount in amounts
    ]
    assert sorted(
        collect_rows(result("redelivery_diff", [*rows, trip(source_file="A")]))
    ) == [
        ("a", at("2023-03-03"), at("2023-03-02"), 4, 1, 2),
        ("a", at("2023-03-04"), at("2023-03-03"), 5, 0, 0),
    ]


def test_gap_requires_at_least_six_hours_without_trips(result):
    rows = [
        trip(f"2023-01-01 {time}", total_amount=-1)
        for time in ("05:59:59", "12:00", "18:00")
    ]
    gaps = sorted(
        collect_rows(result("vendor_silent_hours", [*rows, trip(vendor_id=None)]))
    )
    assert gaps == [
        (1, at("2023-01-01 06:00"), at("2023-01-01 12:00"), 6),
        (1, at("2023-01-01 19:00"), at("2023-06-01"), 151 * 24 - 19),
        *(
            (vendor, at("2023-01-01"), at("2023-06-01"), 151 * 24)
            for vendor in (2, 6, 7)
        ),
    ]


def test_net_revenue_ignores_partial_and_duplicate_refunds(result):
    rows = [trip(total_amount=amount) for amount in (20, 20, -20, -20, 30, -15)]
    assert collect_rows(result("monthly_net_revenue", rows)) == [
        (at("2023-03-01"), 2, 1, 50.0, 30.0)
    ]


def test_completeness_uses_first_ingestion_date_of_each_trip(result):
    loads = [(1, "03-31 23:59"), (1, "06-01"), (2, "04-01"), (3, "04-04"), (4, "05-01")]
    rows = [
        trip(total_amount=amount, ingestion_ts=at(f"2023-{day}"))
        for amount, day in loads
    ]
    loaded_pcts = dict(
        collect_rows(
            result("month_completeness", rows).select("days_after", "loaded_pct")
        )
    )
    assert loaded_pcts == {0: 25, 1: 50, 3: 50, 7: 75, 14: 75, 30: 75}


def test_repair_is_proposed_only_if_repaired_row_passes_all_rules(result):
    rows = [
        trip(seconds=-600),
        trip(total_amount=1000.01),
        trip(total_amount=1000),
        trip(total_amount=-20),
        trip(seconds=0),
        trip(total_amount=None, passenger_count=0),
    ]
    repairs_df = result("quarantine_repairs", rows).select(
        "repair", "total_amount", "pickup_ts"
    )
    assert sorted(collect_rows(repairs_df)) == [
        ("add_up_total", 20.0, at("2023-03-01 10:00")),
        ("swap_times", 20.0, at("2023-03-01 09:50")),
    ]
