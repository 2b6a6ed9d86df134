"""Edge-case tests for column expressions."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampType

from sluicebox.functions.columns import (
    any_of,
    to_bitmask,
    fingerprint,
    quoted,
    quote_sql_string,
)
from sluicebox.functions.numbers import (
    cents,
    finite_or_null,
    floor_div,
    percent_change,
    percent_of,
)
from sluicebox.functions.text import parse_strictly
from sluicebox.functions.times import (
    instant,
    month_bounds,
    month_start,
    seconds_between,
    utc_date,
    utc_hour,
)
from sluicebox.trips.layers import with_time_features
from tests.compare import collect_rows
from tests.tables import at


@pytest.fixture
def values(spark):
    def evaluate(*columns):
        aliased_columns = (
            column.alias(f"c{index}") for index, column in enumerate(columns)
        )
        return list(collect_rows(spark.range(1).select(*aliased_columns))[0])

    return evaluate


def test_percent_of_rounds_half_to_even_and_returns_null_for_zero_total(values):
    one, three, zero, total = map(F.lit, (1, 3, 0, 128))
    actual = values(
        percent_of(one, total, 4), percent_of(three, total, 4), percent_of(one, zero)
    )
    assert actual == [0.7812, 2.3438, None]


def test_percent_change_is_relative_to_old_value(values):
    old, new, zero = map(F.lit, (40.0, 41.0, 0.0))
    assert values(percent_change(new, old), percent_change(new, zero)) == [2.5, None]


def test_cents_rounds_decimal_value_half_up(values):
    amounts = [1.005, 1.0049, 0.285, 0.29, 1000.0, 0.004, 0.125]
    assert values(*(cents(F.lit(a)) for a in amounts)) == [
        101,
        100,
        29,
        29,
        100_000,
        0,
        13,
    ]


def test_non_finite_values_become_null(values):
    actual = values(
        *(finite_or_null(F.lit(number)) for number in (nan, inf, -inf, -2.5))
    )
    assert actual == [None, None, None, -2.5]


def test_floor_div_rounds_down_for_negative_and_large_values(values):
    numbers = [-7, -1, 0, 7, 2**63 - 1]
    assert values(*(floor_div(F.lit(n), 3) for n in numbers)) == [
        n // 3 for n in numbers
    ]


def test_datetime_functions_handle_pre_epoch_timestamps_in_utc(values):
    ts = F.lit(instant("1969-12-31 23:59:59.5"))
    actual = values(utc_date(ts), utc_hour(ts), month_start(ts))
    assert actual == [date(1969, 12, 31), 23, at("1969-12-01")]
    assert values(seconds_between(ts, F.lit(instant("1970-01-01 00:00:00.1")))) == [1]


def test_month_bounds_handles_year_rollover():
    assert month_bounds("2023-12") == (instant("2023-12-01"), instant("2024-01-01"))


def test_duration_minutes_match_spark_rounding_up_to_three_days(spark):
    trips_df = spark.range(3 * 86_400).selectExpr(
        "id", "timestamp_seconds(0) AS pickup_ts", "timestamp_seconds(id) AS dropoff_ts"
    )
    assert (
        with_time_features(trips_df)
        .filter("trip_duration_min != round(id / 60, 2)")
        .isEmpty()
    )


def test_strict_parsing_accepts_only_valid_formats(values):
    # The malformed strings are synthetic test data.
    cases = [
        (" -07 ", LongType(), -7),
        ("9223372036854775808", LongType(), None),
        ("2.50", DoubleType(), 2.5),
        ("1e3", DoubleType(), None),
        ("2\n", DoubleType(), None),
        ("2023-03-12T02:30:00.5", TimestampType(), at("2023-03-12 02:30:00.5")),
        ("2023-02-30 10:00:00", TimestampType(), None),
    ]
    actual = values(
        *(parse_strictly(F.lit(text), data_type) for text, data_type, _ in cases)
    )
    assert actual == [expected for _, _, expected in cases]


def test_fingerprint_distinguishes_null_positions_and_normalizes_signed_zero(values):
    null = F.lit(None).cast("long")
    one = F.lit(1).cast("long")
    equal_when_swapped = fingerprint(null, one) == fingerprint(one, null)
    assert values(
        equal_when_swapped, fingerprint(F.lit(0.0)) == fingerprint(F.lit(-0.0))
    ) == [False, True]


def test_any_of_and_to_bitmask_combine_conditions(values):
    flags = [F.lit(flag) for flag in (True, False, True)]
    assert values(any_of([]), any_of(flags), to_bitmask(flags), to_bitmask([])) == [
        False,
        True,
        5,
        0,
    ]


def test_sql_identifiers_and_string_literals_are_escaped(spark):
    identifier = "it's a `b`.c \\"
    literal = "it's ${spark.app.name} \\"
    row = spark.sql(
        f"SELECT {quote_sql_string(literal)} AS {quoted(identifier)}"
    ).first()
    assert row.asDict() == {identifier: literal}
