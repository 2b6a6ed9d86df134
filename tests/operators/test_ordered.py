"""Test block-wise ranks, sums and quantiles against single-task reference implementations."""

import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluicebox.operators.ordered import (
    with_preceding_max,
    with_global_rank,
    with_running_sums,
    with_trailing_sums,
)
from sluicebox.operators.quantiles import exact_quantiles, exact_quantiles_by_blocks
from sluicebox.session import session_settings
from sluicebox.sources.datasets import from_rows
from tests.compare import assert_same_rows, collect_rows

QUANTILES = {"lowest": Fraction(0), "third": Fraction(1, 3), "highest": Fraction(1)}


@pytest.fixture
def rows(spark):
    """Yield a DataFrame with key skew, null keys and ties, using blocks of about three rows."""
    rng = Random(2)
    keys = [1, 1, 1, 2, None]
    values = [None, *range(-12, 12)]
    records = [(rng.choice(keys), step, rng.choice(values)) for step in range(90)]
    small_block_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_block_conf):
        yield from_rows(spark, records, "key int, step int, value bigint")


@pytest.mark.parametrize("columns", [["step"], ["key"], ["key", "value"]])
def test_ties_share_global_rank_across_blocks(rows, columns):
    rank = F.rank().over(Window.orderBy(*map(F.desc, columns))).cast("long")
    assert_same_rows(
        with_global_rank(rows, columns, "rank"), rows.select(rank.alias("rank"), "*")
    )


def test_running_sums_include_ties(rows):
    expected_df = rows.selectExpr(
        "*",
        "sum(step) OVER (PARTITION BY key ORDER BY value) AS running_step",
        "sum(step) OVER (PARTITION BY key) AS total_step",
    )
    assert_same_rows(with_running_sums(rows, ["key"], "value", ["step"]), expected_df)


def test_preceding_max_excludes_current_row(rows):
    window_spec = "ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = rows.selectExpr("*", f"max(value) OVER ({window_spec}) AS reached")
    assert_same_rows(with_preceding_max(rows, "step", "value", "reached"), expected_df)


@pytest.mark.parametrize("length", [1, 7])
def test_trailing_sums_span_multiple_blocks(rows, length):
    window_spec = f"PARTITION BY key ORDER BY step ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
    expected_df = rows.selectExpr(
        "*", f"sum(value) OVER ({window_spec}) AS trailing_value"
    )
    assert_same_rows(
        with_trailing_sums(rows, ["key"], "step", ["value"], length), expected_df
    )


def test_exact_quantiles_match_nearest_rank_values(rows):
    expected, records = set(), collect_rows(rows)
    for key in (1, 2, None):
        values = sorted(
            value
            for row_key, _, value in records
            if row_key == key and value is not None
        )
        ranks = (
            max(math.ceil(len(values) * fraction), 1) for fraction in QUANTILES.values()
        )
        expected.add((key, *(values[rank - 1] for rank in ranks)))
    blockwise_df = exact_quantiles_by_blocks(rows, ["key"], "value", QUANTILES, width=5)
    assert (
        set(collect_rows(exact_quantiles(rows, ["key"], "value", QUANTILES)))
        == expected
    )
    assert set(collect_rows(blockwise_df)) == expected
