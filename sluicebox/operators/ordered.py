"""Skew-resistant window calculations that avoid sorting a whole group in one task.

A plain window sends all rows of a key to a single task. These operators range-partition the data
into blocks of roughly equal size regardless of its distribution, process the blocks in parallel,
and exchange only a few rows per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName
from sluicebox.operators.combine import join_null_safe
from sluicebox.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def with_global_rank(
    df: DataFrame, rank_by: Sequence[str], output_col: str
) -> DataFrame:
    """Prepend each row's global rank by ``rank_by``, descending. Tied rows share a rank.

    A large group of ties can span several blocks; all of its rows get the rank assigned in the
    first of those blocks.
    """
    order_by = [F.desc(column) for column in rank_by]
    partitioned = _assign_range_blocks(df, [*order_by, F.xxhash64(*df.columns)])
    ranked = partitioned.withColumn(
        "_rank", F.rank().over(Window.partitionBy(BLOCK_COLUMN).orderBy(*order_by))
    )
    bounds = (
        F.struct(*(agg_fn(column, "_rank").alias(column) for column in rank_by)).alias(
            label
        )
        for label, agg_fn in (("first", F.min_by), ("last", F.max_by))
    )
    block_stats = ranked.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.max("_rank").alias("last_rank"), *bounds
    )
    # These windows process only one row per block.
    window = Window.orderBy(BLOCK_COLUMN)
    continues_tie = F.col("first").eqNullSafe(F.lag("last").over(window))
    offsets = (
        block_stats.withColumn("_offset", F.sum("size").over(window) - F.col("size"))
        .withColumn(
            "last_rank", F.expr("min(_offset + last_rank) OVER (PARTITION BY last)")
        )
        .withColumn("_carried", F.when(continues_tie, F.lag("last_rank").over(window)))
        .select(BLOCK_COLUMN, "_offset", "_carried")
    )
    rank = F.expr("coalesce(if(_rank = 1, _carried, NULL), _offset + _rank)").alias(
        output_col
    )
    return ranked.join(offsets, BLOCK_COLUMN).select(rank, *df.columns)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` (cumulative sum, including ties) and ``total_<column>`` per key."""
    partitioned = _assign_range_blocks(df, [*keys, order_by])
    window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_by)
    local_sums = partitioned.withColumns(
        {f"_local_{c}": F.sum(c).over(window) for c in columns}
    )
    offsets = _aggregate_preceding_blocks(partitioned, keys, columns, F.sum)
    return join_null_safe(local_sums, offsets, [*keys, BLOCK_COLUMN]).selectExpr(
        *df.columns,
        *(
            f"coalesce(_local_{c}, 0) + coalesce(_before_{c}, 0) AS running_{c}"
            for c in columns
        ),
        *(f"_overall_{c} AS total_{c}" for c in columns),
    )


def with_preceding_max(
    df: DataFrame, order_by: str, column: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``column`` over all preceding rows. ``order_by`` must be unique."""
    partitioned = _assign_range_blocks(df, [order_by])
    preceding = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_max = partitioned.withColumn("_local", F.max(column).over(preceding))
    block_max = _aggregate_preceding_blocks(partitioned, [], [column], F.max)
    preceding_max = F.greatest("_local", f"_before_{column}").alias(output_col)
    return local_max.join(block_max, BLOCK_COLUMN).select(*df.columns, preceding_max)


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Add ``trailing_<column>``: the sum of the key's previous ``window_size`` rows, null if none.

    Only the first rows of a block depend on earlier blocks, and only on their last rows, so just
    these boundary rows are shuffled by key. ``order_by`` must be unique within each key.
    """

    def add_sums(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(-window_size, -1)
        )
        return input_df.withColumns(
            {f"trailing_{c}": F.sum(c).over(window) for c in columns}
        )

    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_by)
    flagged = _assign_range_blocks(df, [*keys, order_by]).withColumns(
        {
            "_at_head": F.row_number().over(block_window) <= window_size,
            "_at_tail": F.lead(BLOCK_COLUMN, window_size).over(block_window).isNull(),
        }
    )
    interior_rows = add_sums(flagged, [*keys, BLOCK_COLUMN]).filter("NOT _at_head")
    head_rows = add_sums(flagged.filter("_at_head OR _at_tail"), keys).filter(
        "_at_head"
    )
    return interior_rows.unionByName(head_rows).drop(
        BLOCK_COLUMN, "_at_head", "_at_tail"
    )


def _assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows and add the partition id as a block id. Tied rows share a block."""
    # Spark derives range boundaries from a random sample, so materialize to keep them stable.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def _aggregate_preceding_blocks(
    partitioned: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Per key and block, aggregate each column over the key's preceding blocks and all blocks."""
    totals = partitioned.groupBy(*keys, BLOCK_COLUMN).agg(
        *(agg_fn(c).alias(c) for c in columns)
    )
    window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return totals.select(
        *keys,
        BLOCK_COLUMN,
        *(agg_fn(c).over(preceding).alias(f"_before_{c}") for c in columns),
        *(agg_fn(c).over(unbounded).alias(f"_overall_{c}") for c in columns),
    )
