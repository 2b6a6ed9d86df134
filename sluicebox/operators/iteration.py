"""Iterative fitting algorithms over pre-aggregated counts.

The counts are materialized once. Each iteration runs one aggregation over them to update a small
parameter table, which is broadcast to the next iteration if its measured size allows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.operators.dedup import COPIES, count_rows_per_key
from sluicebox.sources.scratch import materialize


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    num_stddevs: float = 3.0,
    tolerance: float = 0.005,
    max_cuts: int = 10,
) -> DataFrame:
    """Iteratively sigma-clip values above ``mean + num_stddevs * stddev + tolerance`` per key.

    Returns ``row_count``, ``rows_kept``, ``cuts`` (iterations that removed rows), and the ``mean``
    and ``limit`` of the retained values. A key converges once no value exceeds its limit and is
    then skipped. Stops when all keys have converged or after ``max_cuts`` iterations.
    """
    values = df.select(*keys, F.col(value).alias("value"))
    counts = materialize(count_rows_per_key(values, [*keys, "value"]))

    def compute_stats(inliers: DataFrame, iteration: int) -> DataFrame:
        # Center the moments on the previous mean to avoid losing precision.
        m1, m2 = (
            f"sum({COPIES} * pow(value - mean, {n})) / sum({COPIES})" for n in (1, 2)
        )
        mean = f"max(mean) + {m1}"
        stddev = f"sqrt(greatest({m2} - pow({m1}, 2), 0))"
        return inliers.groupBy(*keys).agg(
            F.expr(f"coalesce(max(row_count), sum({COPIES})) AS row_count"),
            F.expr(f"sum({COPIES}) AS rows_kept"),
            F.expr(f"{iteration} AS cuts"),
            F.expr(f"{mean} AS mean"),
            F.expr(
                f"{mean} + {float(num_stddevs)}D * {stddev} + {float(tolerance)}D AS limit"
            ),
            F.expr("max(value) AS greatest"),
        )

    initial = counts.selectExpr("*", "0D AS mean", "CAST(NULL AS long) AS row_count")
    state = as_lookup(compute_stats(initial, 0))
    for iteration in range(1, max_cuts + 1):
        unconverged = state.filter("greatest > limit")
        if unconverged.isEmpty():
            break
        inliers = join_null_safe(counts, unconverged, keys).filter("value <= limit")
        state = as_lookup(
            state.filter("greatest <= limit").union(compute_stats(inliers, iteration))
        )
    return state.drop("greatest")


def rake(
    cells: DataFrame,
    margins: Sequence[str],
    target: str,
    observed: str,
    sweeps: int = 10,
) -> DataFrame:
    """Add a ``weight`` that scales ``observed`` to the ``target`` totals of each margin in turn.

    Uses iterative proportional fitting (Deming and Stephan 1940). ``observed`` must be positive. A
    cell's weight is the product of one factor per margin; each iteration updates one margin.
    """
    materialized, factors = materialize(cells), {}

    def apply_weights() -> DataFrame:
        joined = materialized
        for margin, factor_df in factors.items():
            joined = join_null_safe(joined, factor_df, [margin])
        weight = math.prod(
            (F.col(f"_factor_{margin}") for margin in factors), start=F.lit(1.0)
        )
        return joined.select(*cells.columns, weight.alias("weight"))

    for margin in list(margins) * sweeps:
        factors.pop(margin, None)
        factor = F.sum(target) / F.sum(F.col("weight") * F.col(observed))
        updated_factors = (
            apply_weights().groupBy(margin).agg(factor.alias(f"_factor_{margin}"))
        )
        factors[margin] = as_lookup(updated_factors)
    return apply_weights()
