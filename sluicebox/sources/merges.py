"""Incremental merges that minimize how much of the target table is read and rewritten.

Target tables are partitioned by the UTC day of a timestamp that is part of their key, so a
batch only touches the partitions for the days it contains.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import any_of, fingerprint, quoted
from sluicebox.functions.times import DAY_SECONDS, time_bucket, utc_date
from sluicebox.operators.combine import (
    as_lookup,
    estimate_max_broadcast_rows,
    join_null_safe,
)
from sluicebox.operators.dedup import find_new_keys
from sluicebox.sources.scratch import materialize
from sluicebox.sources.warehouse import LAYOUT_SUFFIX, Warehouse


def day_partition_column(time_column: str) -> str:
    """Return the name of the day partition column derived from ``time_column``."""
    return f"{time_column.removesuffix('_ts')}_day{LAYOUT_SUFFIX}"


def repartition_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Add the ``day_partition_column`` and rebalance on it, splitting large days across tasks."""
    day_column = day_partition_column(time_column)
    return df.withColumn(day_column, utc_date(time_column)).hint(
        "rebalance", day_column
    )


def store_by_day(
    warehouse: Warehouse, table: str, df: DataFrame, time_column: str, write_id: str
) -> DataFrame:
    """Replace a table with an appendable one that is partitioned by day."""
    df = repartition_by_day(df, time_column)
    partition_by = [day_partition_column(time_column)]
    return warehouse.replace(
        table, df, partition_by=partition_by, write_id=write_id, appendable=True
    )


def read_by_day(warehouse: Warehouse, table: str, time_column: str) -> DataFrame:
    """Read a table with its layout columns, first rewriting it into day partitions if needed.

    Tables that only get full refreshes avoid that shuffle; all others incur it once.
    """
    if (
        day_partition_column(time_column)
        not in warehouse.read_with_layout(table).columns
    ):
        df = warehouse.read(table)
        write_id = warehouse.replaced_by(table)
        store_by_day(warehouse, table, df, time_column, write_id)
    return warehouse.read_with_layout(table)


def prune_to_batch(
    target_df: DataFrame,
    batch_df: DataFrame,
    time_column: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Prune the target table, without a shuffle, to rows that may match the batch.

    Matching rows share ``time_column``, so only the batch's days are kept. Late-arriving data
    touches many days with a few rows each. If matches also share ``keys``, a semi join on key
    hashes removes nearly all target rows for the batch's smallest days, covering as many days
    as fit within the broadcast limit.
    """
    # Collects only one count per calendar day to the driver.
    counts = dict(
        batch_df.groupBy(time_bucket(time_column, DAY_SECONDS)).count().collect()
    )
    days = sorted(counts, key=counts.get)
    max_broadcast_rows = (
        estimate_max_broadcast_rows(batch_df.sparkSession, columns=1) if keys else 0
    )
    num_small_days = bisect_right(
        list(accumulate(map(counts.get, days))), max_broadcast_rows
    )
    small_days_df, other_days_df = (
        _filter_by_days(target_df, time_column, d)
        for d in (days[:num_small_days], days[num_small_days:])
    )
    if not num_small_days:
        return other_days_df
    hashes = _filter_by_days(batch_df, time_column, days[:num_small_days]).select(
        fingerprint(*keys).alias("_hash")
    )
    matched_df = small_days_df.join(
        F.broadcast(hashes), fingerprint(*keys) == F.col("_hash"), "semi"
    )
    return matched_df.union(other_days_df)


def batch_partition_filter(batch_df: DataFrame, partition_column: str) -> Column:
    """Return a predicate that selects the partitions present in the batch."""
    # Collects one value per partition, comparable to the catalog's own partition listing.
    values = batch_df.select(partition_column).distinct().toArrow().column(0)
    # Cast dates to strings because out-of-range years do not round-trip through Python.
    values = (
        values.cast(pa.string()) if pa.types.is_date(values.type) else values
    ).to_pylist()
    partition = F.col(partition_column)
    predicate = partition.isin([value for value in values if value is not None])
    return predicate | partition.isNull() if None in values else predicate


def insert_missing(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    *,
    keys: Sequence[str],
    time_key: str,
    write_id: str,
    columns: Sequence[Column] = (),
) -> DataFrame:
    """Append the batch's keys that are not in the table and return the rows for ``write_id``.

    Keys are deduplicated and compared null-safely. ``columns`` are stored with each key and may
    aggregate its rows. ``time_key`` is the key column that determines the day partition.
    """
    if not warehouse.has_write(table, write_id):
        existing_df = batch_df.limit(0)
        if warehouse.exists(table):
            existing_df = prune_to_batch(
                read_by_day(warehouse, table, time_key), batch_df, time_key, keys
            )
        new_df = repartition_by_day(
            find_new_keys(batch_df, existing_df, keys, *columns), time_key
        )
        warehouse.append(table, new_df, write_id, [day_partition_column(time_key)])
    return warehouse.read(table, write_id)


def merge_by_key(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Replace target rows that match the batch's keys with ``merge_fn(matched_df, batch_df)``.

    The day of ``time_column`` must never change for a key. Only the batch's day partitions are
    rewritten, and their unmatched rows are copied unchanged. If ``merge_fn`` is idempotent, this
    call is safe to repeat or retry.
    """
    day_column = day_partition_column(time_column)
    if not warehouse.exists(table):
        initial_df = repartition_by_day(
            merge_fn(batch_df.limit(0), batch_df), time_column
        )
        warehouse.replace(table, initial_df, partition_by=[day_column])
        return
    hashes = batch_df.select(
        utc_date(time_column).alias(day_column), fingerprint(*keys).alias("_hash")
    )
    hashes = as_lookup(hashes.distinct())
    target_df = warehouse.read_with_layout(table).filter(
        batch_partition_filter(hashes, day_column)
    )
    matched_df, unmatched_df = (
        target_df.join(
            hashes.drop(day_column), fingerprint(*keys) == F.col("_hash"), join_type
        )
        for join_type in ("semi", "anti")
    )
    merged_df = repartition_by_day(
        merge_fn(matched_df.drop(day_column), batch_df), time_column
    )
    warehouse.replace_partitions(table, unmatched_df.unionByName(merged_df))


def upsert(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
) -> None:
    """Upsert ``batch_df`` by key, rewriting only the affected day partitions."""

    def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_null_safe(
            existing_df, updates_df.select(*keys), keys, "left_anti"
        ).unionByName(updates_df)

    # The merge reads the batch several times, so materialize it to avoid recomputation.
    merge_by_key(
        warehouse, table, materialize(batch_df), keys, time_column, apply_updates
    )


def _filter_by_days(
    df: DataFrame, time_column: str, days: Sequence[int | None]
) -> DataFrame:
    """Filter to the given days since the Unix epoch; ``None`` matches null timestamps."""
    timestamp = F.col(time_column)
    non_null_days = [day for day in days if day is not None]
    partition = (
        quoted(day_partition_column(time_column))
        if day_partition_column(time_column) in df.columns
        else None
    )
    conditions = [F.isnull(partition or timestamp)] if None in days else []
    if non_null_days and partition:
        dates = ", ".join(f"date_from_unix_date({day})" for day in non_null_days)
        conditions.append(F.expr(f"{partition} IN ({dates})"))
    elif non_null_days:
        # Without partition pruning, data skipping relies on pushing down a simple range predicate.
        day_bounds = (min(non_null_days), max(non_null_days) + 1)
        start, end = (
            F.timestamp_seconds(F.lit(day * DAY_SECONDS)) for day in day_bounds
        )
        epoch_day_sql = f"floor(unix_seconds({quoted(time_column)}) / {DAY_SECONDS})"
        day_filter = F.expr(
            f"{epoch_day_sql} IN ({', '.join(map(str, non_null_days))})"
        )
        conditions.append((timestamp >= start) & (timestamp < end) & day_filter)
    return df.filter(any_of(conditions))
