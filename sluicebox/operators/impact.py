"""Side-by-side comparison of metrics on raw ("naive") and validated ("trusted") data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numbers import percent_change
from sluicebox.operators.combine import join_null_safe, union_by_name

NAIVE = "naive"
TRUSTED = "trusted"
SIDES = (NAIVE, TRUSTED)


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], side: str
) -> DataFrame:
    """Aggregate by ``keys``; each measure's column is named ``<measure>_<side>``."""
    return df.groupBy(*keys).agg(
        *(measure.alias(f"{name}_{side}") for name, measure in measures.items())
    )


def join_summaries(
    naive: DataFrame, trusted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two ``summarize`` results on ``keys``, excluding groups with no trusted rows."""
    measure_names = [
        c.removesuffix(f"_{TRUSTED}") for c in trusted.columns if c not in keys
    ]
    joined = join_null_safe(trusted, naive, keys, "left")
    return joined.select(
        *keys, *(f"{name}_{side}" for name in measure_names for side in SIDES)
    )


def compare_layers(
    raw: DataFrame,
    trusted: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the measures on each layer, then join the aggregated results."""
    return join_summaries(
        summarize(raw, keys, measures, NAIVE),
        summarize(trusted, keys, measures, TRUSTED),
        keys,
    )


def with_percent_change(comparison: DataFrame, measure: str) -> DataFrame:
    """Insert ``delta_pct``, the naive-to-trusted percent change, after the measure's columns."""
    naive, trusted = (f"{measure}_{side}" for side in SIDES)
    columns: list[str | Column] = list(comparison.columns)
    columns.insert(
        columns.index(trusted) + 1, percent_change(trusted, naive).alias("delta_pct")
    )
    return comparison.select(*columns)


def compare_in_cube(
    raw: DataFrame,
    trusted: DataFrame,
    keys: Mapping[str, str],
    count_name: str,
    means: Mapping[str, str],
) -> DataFrame:
    """Compute row counts and means of both layers for every subset of the keys.

    ``keys`` maps each column to its letter code in ``grouped_by``; ``means`` maps each output name
    to the column to average. Each layer is pre-aggregated at the finest grain, so the cube expands
    aggregates rather than input rows.
    """
    partial_aggs = {count_name: F.count("*")}
    for name, column in means.items():
        partial_aggs |= {
            f"{name}_sum": F.sum(column),
            f"{name}_values": F.count(column),
        }
    pre_aggregated = union_by_name(
        (
            summarize(df, list(keys), partial_aggs, side)
            for df, side in ((raw, NAIVE), (trusted, TRUSTED))
        ),
        fill_missing=True,
    )
    counts = {
        f"{count_name}_{side}": f"coalesce(sum({count_name}_{side}), 0)"
        for side in SIDES
    }
    averages = {
        f"{name}_{side}": f"try_divide(sum({name}_sum_{side}), sum({name}_values_{side}))"
        for name in means
        for side in SIDES
    }
    key_codes = (F.when(F.grouping(key) == 0, code) for key, code in keys.items())
    cube = pre_aggregated.cube(*keys).agg(
        F.concat_ws("", *key_codes).alias("grouped_by"),
        *(F.expr(agg_sql).alias(name) for name, agg_sql in (counts | averages).items()),
    )
    label = F.expr("if(grouped_by = '', 'total', grouped_by) AS grouped_by")
    return cube.select(label, *keys, *counts, *averages)
