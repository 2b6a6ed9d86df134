"""Suggest data quality rules by profiling data that is assumed to be mostly valid."""

import math
from collections.abc import Iterator, Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Context
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sluicebox.functions.columns import quote_sql_string
from sluicebox.functions.numbers import finite_or_null
from sluicebox.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    VALIDITY,
    RuleSet,
)
from sluicebox.operators.scorecards import scorecard
from sluicebox.sources.datasets import from_rows

TAIL_FRACTION = 0.002
MIN_CODE_FREQUENCY = 0.005
SUM_TOLERANCE = 0.005


class CandidateRule(NamedTuple):
    """A rule to evaluate. ``condition`` is Spark SQL that can be passed directly to ``Rule``."""

    rule_name: str
    dimension: str
    check_kind: str
    target_column: str
    condition: str


def suggest_rules(
    df: DataFrame,
    measures: Sequence[str],
    codes: Sequence[str],
    comparable: Sequence[Sequence[str]] = (),
    required: Sequence[str] = (),
    max_failed_pct: float = 2.0,
) -> DataFrame:
    """Return rules with a failure rate of at most ``max_failed_pct``, with exact failure counts.

    Generates range checks for ``measures`` and allowed-value checks for ``codes``. Each group in
    ``comparable`` lists columns with the same unit, used for ordering and sum checks. Not-null
    checks cover ``measures``, ``codes`` and ``required``.
    """
    candidates = [
        *_suggest_not_null_rules([*measures, *codes, *required]),
        *_suggest_range_rules(df, measures),
        *_suggest_allowed_value_rules(df, codes),
        *(
            candidate
            for group in comparable
            for candidate in _suggest_cross_column_rules(df, group)
        ),
    ]
    scorecard_df = scorecard(
        df, RuleSet((c.rule_name, c.dimension, c.condition) for c in candidates)
    )
    schema = ", ".join(f"{field} string" for field in CandidateRule._fields)
    return (
        from_rows(df.sparkSession, candidates, schema)
        .join(scorecard_df.drop("dimension"), "rule_name")
        .filter(F.col("failed_pct") <= max_failed_pct)
    )


def _suggest_not_null_rules(columns: Sequence[str]) -> Iterator[CandidateRule]:
    for name in columns:
        yield CandidateRule(
            f"{name}_present", COMPLETENESS, "not_null", name, f"{name} IS NOT NULL"
        )


def _suggest_range_rules(
    df: DataFrame, measures: Sequence[str]
) -> Iterator[CandidateRule]:
    """Yield range rules from the tail quantiles, rounded outward to two significant digits.

    Quantiles are estimated from a histogram with bins about 1% wide. Its size is bounded like a
    quantile sketch, but the result is deterministic.
    """
    values = F.array(*(finite_or_null(name).cast("double") for name in measures))
    bins_df = (
        df.select(F.posexplode(values).alias("position", "value"))
        .dropna()
        .groupBy("position", F.signum("value"), F.floor(F.log(F.abs("value")) * 100))
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = Window.partitionBy("position")
    cumulative_fraction = F.sum("rows").over(window.orderBy("low")) / F.sum(
        "rows"
    ).over(window)
    quantiles = (
        F.expr(f"min(low) FILTER (WHERE reached > {TAIL_FRACTION})"),
        F.expr(f"min(high) FILTER (WHERE reached >= 1 - {TAIL_FRACTION})"),
    )
    bounds_df = (
        bins_df.withColumn("reached", cumulative_fraction)
        .groupBy("position")
        .agg(*quantiles)
    )
    for position, low, high in sorted(bounds_df.collect()):
        name = measures[position]
        low = _round_to_two_significant_digits(low, ROUND_FLOOR)
        high = _round_to_two_significant_digits(high, ROUND_CEILING)
        condition = f"{name} BETWEEN {low} AND {high}"
        yield CandidateRule(
            f"{name}_usual_range", ACCURACY, "in_range", name, condition
        )


def _suggest_allowed_value_rules(
    df: DataFrame, codes: Sequence[str]
) -> Iterator[CandidateRule]:
    """Yield rules allowing values that meet ``MIN_CODE_FREQUENCY``, which bounds the list size."""
    string_values = F.array(*(F.col(name).cast("string") for name in codes))
    exploded_df = df.select(F.posexplode(string_values).alias("position", "code"))
    counts_df = exploded_df.groupBy("position", "code").count()
    row_count = counts_df.agg(F.try_divide(F.sum("count"), F.lit(len(codes)))).scalar()
    frequent = counts_df.filter(
        F.col("count") >= row_count * MIN_CODE_FREQUENCY
    ).collect()
    for position, name in enumerate(codes):
        values = [
            row.code
            for row in frequent
            if row.position == position and row.code is not None
        ]
        if isinstance(df.schema[name].dataType, NumericType):
            values = sorted(
                (value for value in values if math.isfinite(float(value))), key=float
            )
        else:
            values = [quote_sql_string(value) for value in sorted(values)]
        if values:
            condition = f"{name} IN ({', '.join(values)})"
            yield CandidateRule(f"{name}_known", VALIDITY, "one_of", name, condition)


def _suggest_cross_column_rules(
    df: DataFrame, columns: Sequence[str]
) -> Iterator[CandidateRule]:
    for low, high in permutations(columns, 2):
        yield CandidateRule(
            f"{low}_at_most_{high}", CONSISTENCY, "ordering", low, f"{low} <= {high}"
        )
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    for total_col in numeric_cols:
        other_cols = [name for name in numeric_cols if name != total_col]
        for addends in (*combinations(other_cols, 2), *combinations(other_cols, 3)):
            condition = f"abs({total_col} - ({' + '.join(addends)})) <= {SUM_TOLERANCE}"
            name = f"{total_col}_is_{'_plus_'.join(addends)}"
            yield CandidateRule(name, CONSISTENCY, "sum", total_col, condition)


def _round_to_two_significant_digits(value: float, rounding_mode: str) -> float:
    rounded = float(Context(prec=2, rounding=rounding_mode).create_decimal(repr(value)))
    return rounded if math.isfinite(rounded) else value
