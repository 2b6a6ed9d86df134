"""Exact quantiles per key, computed from value counts instead of sorted rows.

The quantile at a fraction is the value at 1-based rank ``ceil(n * fraction)`` among a key's ``n``
non-null values in ascending order.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.numbers import floor_div
from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.operators.dedup import COPIES, count_rows_per_key

BLOCK_COLUMN = "_block"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Compute one quantile column per named fraction for values of bounded cardinality.

    Suited to values such as capped amounts in cents. A task sorts one count per distinct value of a
    key, regardless of the key's row count.
    """
    cumulative = _with_cumulative_counts(
        count_rows_per_key(df.dropna(subset=[value]), [*keys, value]), keys, value
    )
    return cumulative.groupBy(*keys).agg(
        *(
            _value_at_rank(value, _quantile_rank_sql(fraction)).alias(name)
            for name, fraction in fractions.items()
        )
    )


def exact_quantiles_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, Fraction],
    width: int,
) -> DataFrame:
    """Compute the same result as ``exact_quantiles`` for high-cardinality integers.

    The first pass counts rows per block of ``width`` values to locate each quantile's block. The
    second counts individual values in those blocks only. Neither pass shuffles the input rows.
    """
    binned = df.dropna(subset=[value]).withColumn(BLOCK_COLUMN, floor_div(value, width))
    block_counts = _with_cumulative_counts(
        count_rows_per_key(binned, [*keys, BLOCK_COLUMN]), keys, BLOCK_COLUMN
    )
    ranks_in_block = {
        f"_place_{name}": F.expr(
            f"{_quantile_rank_sql(fraction)} - (_last_place - {COPIES})"
        )
        for name, fraction in fractions.items()
    }
    target_blocks = (
        block_counts.withColumns(ranks_in_block)
        .filter(
            " OR ".join(
                f"{rank_col} BETWEEN 1 AND {COPIES}" for rank_col in ranks_in_block
            )
        )
        .select(*keys, BLOCK_COLUMN, *ranks_in_block)
    )
    candidates = join_null_safe(binned, as_lookup(target_blocks), [*keys, BLOCK_COLUMN])
    counts = count_rows_per_key(
        candidates, [*keys, BLOCK_COLUMN, *ranks_in_block, value]
    )
    quantiles = (
        _value_at_rank(value, rank_col).alias(name)
        for name, rank_col in zip(fractions, ranks_in_block, strict=True)
    )
    return (
        _with_cumulative_counts(counts, [*keys, BLOCK_COLUMN], value)
        .groupBy(*keys)
        .agg(*quantiles)
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add each value's cumulative count within its key, and the key's total count."""
    window = Window.partitionBy(*keys).orderBy(value)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumns(
        {
            "_last_place": F.sum(COPIES).over(window),
            "_size": F.sum(COPIES).over(unbounded),
        }
    )


def _quantile_rank_sql(fraction: Fraction) -> str:
    numerator, denominator = fraction.as_integer_ratio()
    return f"greatest((_size * {numerator} + {denominator - 1}) DIV {denominator}, 1)"


def _value_at_rank(value: str, rank_sql: str) -> Column:
    contains_rank = F.expr(
        f"{rank_sql} BETWEEN _last_place - {COPIES} + 1 AND _last_place"
    )
    return F.min(F.when(contains_rank, F.col(value)))
