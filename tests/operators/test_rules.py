"""Tests for trip rule boundary values and general rule set invariants."""

from datetime import timedelta
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicebox import Rule, RuleSet, TripLimits
from sluicebox.operators.attribution import compare_rule_sets
from sluicebox.operators.rules import at_most
from sluicebox.operators.scorecards import count_failures, scorecard
from sluicebox.operators.validation import (
    FAILED_RULES_COLUMN,
    IS_VALID_COLUMN,
    flag_rows,
    rejected_rows,
    valid_rows,
)
from sluicebox.trips.layers import (
    flag_trips,
    get_rejected_trips,
    trusted_trips,
    get_valid_trips,
)
from sluicebox.trips.rules import get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS
from tests.compare import assert_same_rows, collect_rows
from tests.odd_data import (
    EDGE_CASE_PICKUP_TIMES,
    EDGE_CASE_DURATIONS,
    EDGE_CASE_VALUES,
    PICKUP_TIMES,
)
from tests.tables import at, trip, make_trips_df

COMPLETENESS_RULES = (
    "pickup_not_null dropoff_not_null total_amount_not_null passenger_count_not_null"
)
BOUNDARY_CASES = [
    (trip("2023-01-01", 1, total_amount=0.01), ""),
    (
        trip(
            "2023-05-31 23:59:59",
            86_400,
            vendor_id=7,
            passenger_count=6,
            total_amount=1000,
        ),
        "",
    ),
    (trip(vendor_id=None), ""),
    (trip(vendor_id=6, passenger_count=1.5), ""),
    (trip("2023-03-01 10:00:00.9", 0.2), ""),
    (trip(pickup_ts=None), "pickup_not_null"),
    (trip(dropoff_ts=None), "dropoff_not_null"),
    (trip(total_amount=None), "total_amount_not_null"),
    (trip(passenger_count=None), "passenger_count_not_null"),
    (trip(**dict.fromkeys(CORE_COLUMNS)), COMPLETENESS_RULES),
    (trip(total_amount=0), "total_amount_positive"),
    (trip(total_amount=1000.01), "total_amount_within_cap"),
    (trip(total_amount=nan), "total_amount_within_cap"),
    (trip(passenger_count=0), "passenger_count_in_range"),
    (trip(passenger_count=7), "passenger_count_in_range"),
    (trip(passenger_count=nan), "passenger_count_in_range"),
    (trip(seconds=0), "dropoff_after_pickup trip_duration_within_24h"),
    (trip("2023-03-01 10:00:00.1", 0.8), "trip_duration_within_24h"),
    (trip(seconds=86_401), "trip_duration_within_24h"),
    (trip("2022-12-31 23:59:59"), "pickup_within_period"),
    (trip("2023-06-01"), "pickup_within_period"),
    (trip(vendor_id=5), "vendor_id_valid"),
    (
        trip("2023-07-01", -3600, vendor_id=3, passenger_count=0, total_amount=-5),
        "total_amount_positive passenger_count_in_range dropoff_after_pickup "
        "trip_duration_within_24h pickup_within_period vendor_id_valid",
    ),
]

trip_strategy = st.builds(
    trip,
    st.sampled_from(PICKUP_TIMES + EDGE_CASE_PICKUP_TIMES),
    st.just(600) | st.sampled_from(EDGE_CASE_DURATIONS),
    **{
        name: st.just(trip()[name]) | st.sampled_from(EDGE_CASE_VALUES[name])
        for name in CORE_COLUMNS[:3]
    },
)


def is_valid(row):
    start, end = (
        row[name].replace(microsecond=0) for name in ("pickup_ts", "dropoff_ts")
    )
    return (
        row["vendor_id"] in (None, 1, 2, 6, 7)
        and 1 <= (row["passenger_count"] or 0) <= 6
        and 0 < (row["total_amount"] or 0) <= 1000
        and at("2023-01-01") <= start < at("2023-06-01")
        and timedelta(0) < end - start <= timedelta(days=1)
    )


def test_boundary_rows_report_expected_failed_rules(spark):
    flagged_df = flag_rows(
        make_trips_df(spark, [row for row, _ in BOUNDARY_CASES]), get_trip_rules()
    )
    expected = [
        (failed_rules.split(), not failed_rules) for _, failed_rules in BOUNDARY_CASES
    ]
    assert (
        collect_rows(flagged_df.select(FAILED_RULES_COLUMN, IS_VALID_COLUMN))
        == expected
    )


def test_rule_flag_is_null_for_null_input(spark):
    row = flag_rows(
        make_trips_df(spark, [trip(total_amount=None)]), get_trip_rules()
    ).first()
    assert (row.pass__total_amount_not_null, row.pass__total_amount_positive) == (
        False,
        None,
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(trip_strategy, min_size=30, max_size=60))
def test_every_row_is_either_valid_or_rejected(spark, rows):
    trips_df = make_trips_df(spark, rows)
    expected_valid = list(filter(is_valid, rows))
    assert_same_rows(get_valid_trips(trips_df), make_trips_df(spark, expected_valid))
    counts = count_failures(trips_df, get_trip_rules()).first()
    assert (
        get_rejected_trips(trips_df).count()
        == counts.any_failure
        == len(rows) - len(expected_valid)
    )
    assert max(counts[:11]) <= counts.any_failure <= sum(counts[:11])


def test_cleaning_is_idempotent(spark):
    rows = [
        trip(),
        trip(source_file="other"),
        trip(vendor_id=None),
        trip(vendor_id=None),
    ]
    trusted_df = trusted_trips(make_trips_df(spark, rows))
    assert trusted_df.count() == 2
    assert_same_rows(trusted_trips(trusted_df), trusted_df)


def test_all_limits_can_be_relaxed(spark):
    row = trip("2024-02-01", 90_000, vendor_id=9, passenger_count=8, total_amount=2000)
    limits = TripLimits("2024-01-01", "2025-01-01", 2000, 0, 8, 25, (9,))
    assert get_valid_trips(make_trips_df(spark, [row]), limits).count() == 1


def test_custom_rules_accept_sql_or_column_expressions_on_any_bronze_column(spark):
    rules = get_trip_rules() + [
        ("tip below fare", "consistency", "tip_amount < fare_amount"),
        Rule("short.trip", "accuracy", F.col("trip_distance") < 50),
    ]
    flagged_df = flag_trips(
        make_trips_df(spark, [trip(tip_amount=99, trip_distance=70)]), rules
    )
    assert flagged_df.first()[FAILED_RULES_COLUMN] == ["tip below fare", "short.trip"]
    assert (
        scorecard(flagged_df, rules.on_flags).filter("failed_records = 1").count() == 2
    )


def test_rule_names_must_be_unique(spark):
    with pytest.raises(ValueError, match="pickup_not_null"):
        get_trip_rules() + [("pickup_not_null", "completeness", "true")]


def test_empty_rule_set_accepts_all_rows(spark):
    df, rules = spark.range(3), RuleSet([])
    assert (valid_rows(df, rules).count(), rejected_rows(df, rules).count()) == (3, 0)
    assert scorecard(df, rules).count() == 0


def test_compare_rule_sets_supports_more_than_64_conditions(spark):
    candidates = {
        f"cap {cap}": RuleSet([at_most("cap", "id", cap)]) for cap in range(70)
    }
    comparison_df = compare_rule_sets(
        spark.range(100).union(spark.range(100)), candidates, ["id"], "id"
    )
    assert collect_rows(comparison_df) == [
        (f"cap {n}", 2 * (99 - n), n + 1, n / 2) for n in range(70)
    ]
