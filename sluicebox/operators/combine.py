"""Helpers for combining DataFrames: unions, null-safe joins and size-checked broadcast lookups."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from sluicebox.functions.columns import ColumnOrName, fingerprint, quoted, sum_of
from sluicebox.sources.scratch import materialize

MAX_BROADCAST_BYTES_CONF = "spark.sluicebox.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# In-memory size of a broadcast row: one slot per column, plus its header and hash table entry.
COLUMN_BYTES = 8
ROW_OVERHEAD_BYTES = 48


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` fills absent columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table to stack")
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def as_lookup(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for a join with a much larger table, broadcasting it if it fits.

    Spark cannot know an aggregate's size at planning time and would shuffle the large table first,
    so the aggregate is materialized and measured. It is broadcast if it fits within
    ``spark.sluicebox.maxBroadcastBytes``. Otherwise it falls back to a shuffle join with adaptive
    query execution (AQE) skew handling, which would not apply directly on top of an aggregation.
    """
    size_exprs = [_variable_size_sql(field) for field in df.schema]
    if None in size_exprs:
        return materialize(df)
    column_sizes = (F.expr(f"coalesce(sum({expr}), 0)") for expr in size_exprs if expr)
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.expr("count(1) AS rows"),
            sum_of(column_sizes).alias("text_bytes"),
        )
    )
    metrics = observation.get
    max_rows = estimate_max_broadcast_rows(
        df.sparkSession, len(df.columns), metrics["text_bytes"]
    )
    return (
        F.broadcast(materialized_df) if metrics["rows"] <= max_rows else materialized_df
    )


def _variable_size_sql(field: StructField) -> str | None:
    """Return SQL for a field's variable-length bytes: empty if fixed-width, ``None`` if unknown."""
    data_type = field.dataType
    name = quoted(field.name)
    if isinstance(data_type, StringType | BinaryType):
        return f"octet_length({name})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{COLUMN_BYTES}L * (array_size({name}) + 2)"
    return "" if isinstance(data_type, AtomicType) else None


def prefilter_groups(
    df: DataFrame, keys: Sequence[ColumnOrName], having: Column
) -> DataFrame:
    """Keep rows whose group satisfies the aggregate ``having``, allowing false positives.

    Only a hash of the keys is shuffled, so this is a cheap first pass when few groups match.
    Groups with colliding hashes are evaluated together, so ``having`` must be monotonic: it must
    stay true as a group gains rows, like ``count(*) > 1``.
    """
    hashed_df = df.withColumn("_hash", fingerprint(*keys))
    matched_df = (
        hashed_df.groupBy("_hash")
        .agg(having.alias("_chosen"))
        .filter("_chosen")
        .select("_hash")
    )
    return hashed_df.join(as_lookup(matched_df), "_hash", "left_semi").drop("_hash")


def estimate_max_broadcast_rows(
    spark: SparkSession, columns: int, text_bytes: int = 0
) -> int:
    """Estimate how many rows fit in ``spark.sluicebox.maxBroadcastBytes`` minus ``text_bytes``."""
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    return (max_bytes - text_bytes) // (ROW_OVERHEAD_BYTES + columns * COLUMN_BYTES)
