"""Deduplication and duplicate metrics. Null keys are treated as equal throughout.

All operators use aggregations, so duplicates are combined map-side before the shuffle and even
a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.combine import prefilter_groups

COPIES = "copies"


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys``. Use ``deduplicate_by_max`` to keep other columns too."""
    return df.select(*keys).distinct()


def count_rows_per_key(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return each distinct combination of ``keys`` with its row count in ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias(COPIES))


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with the lexicographically greatest ``order_cols`` values.

    ``aggregates`` are computed over all rows for the key.
    """
    max_struct = F.max(F.struct(*order_cols)).alias("_best")
    grouped_df = df.groupBy(*keys).agg(max_struct, *aggregates)
    return grouped_df.select(*keys, "_best.*", *grouped_df.columns[len(keys) + 1 :])


def find_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the distinct ``keys`` not in ``existing_df``, with ``aggregates`` computed per key.

    A single aggregation replaces a deduplication and an anti join, which would shuffle twice.
    """
    flagged_df = existing_df.select(*keys, F.lit(True).alias("_seen"))
    union_df = df.unionByName(flagged_df, allowMissingColumns=True)
    grouped_df = union_df.groupBy(*keys).agg(
        *aggregates, F.count("_seen").alias("_seen")
    )
    return grouped_df.filter("_seen = 0").drop("_seen")


def duplicate_count_aggregates() -> list[Column]:
    """Return aggregates over ``count_rows_per_key`` output: rows before, after and removed."""
    return [
        F.expr(f"coalesce(sum({COPIES}), 0) AS rows_before"),
        F.expr("count(1) AS rows_after"),
        F.expr(f"coalesce(sum({COPIES} - 1), 0) AS duplicates_removed"),
    ]


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows before and after deduplicating on ``keys``, and the duplicates removed."""
    return count_rows_per_key(df, keys).agg(*duplicate_count_aggregates())


def trace_duplicates(
    df: DataFrame, keys: Sequence[str], source_col: str, loaded_at_col: str
) -> DataFrame:
    """Return the row count, source count, and first and last load time for each duplicated key.

    ``first_<source_col>`` is the source of the earliest row, with ties going to the smallest value.
    Sources are long strings and most keys are unique, so only duplicates are shuffled with theirs.
    """
    first_col = f"first_{loaded_at_col}"
    last_col = f"last_{loaded_at_col}"
    candidates_df = prefilter_groups(df, keys, F.count("*") > 1)
    per_source_df = candidates_df.groupBy(*keys, source_col).agg(
        F.count("*").alias(COPIES),
        F.min(loaded_at_col).alias(first_col),
        F.max(loaded_at_col).alias(last_col),
    )
    grouped_df = per_source_df.groupBy(*keys).agg(
        F.sum(COPIES).alias(COPIES),
        F.count("*").alias("file_count"),
        F.min(F.struct(first_col, source_col))[source_col].alias(f"first_{source_col}"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    )
    return grouped_df.filter(F.col(COPIES) > 1)
