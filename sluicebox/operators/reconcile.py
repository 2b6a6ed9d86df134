"""Row count and checksum reconciliation to detect missing or extra rows between layers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint
from sluicebox.operators.combine import union_by_name

BALANCE_CONDITION = "bronze_rows - quarantine_rows - duplicates_removed = silver_rows"


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named layer with its ``row_count``."""
    return union_by_name(
        df.agg(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )


def reconcile(
    layers: Mapping[str, DataFrame], duplicates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Check per group that the bronze count minus quarantine and duplicates equals silver.

    ``layers`` must include ``bronze``, ``quarantine`` and ``silver``; each count is reported as
    ``<layer>_rows``. ``duplicates`` provides ``duplicates_removed``, counted among the valid rows.
    No count is derived from the others, so a discrepancy in any layer shows up in ``balanced``.
    """
    counts = [
        df.groupBy(*by).agg(F.count("*").alias(f"{n}_rows")) for n, df in layers.items()
    ]
    counts.insert(
        list(layers).index("silver"), duplicates.select(*by, "duplicates_removed")
    )
    return reconcile_counts(counts, by)


def reconcile_counts(counts: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Run the ``reconcile`` check on precomputed per-group counts."""
    return _align_counts(counts, by).withColumn("balanced", F.expr(BALANCE_CONDITION))


def compare_checksums(
    tables: Mapping[str, DataFrame], columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each table's ``<name>_rows`` per group and whether all checksums are ``identical``.

    The checksum is the exact sum of the row hashes, so it counts duplicates and ignores row order.
    No input rows are shuffled, and the chance of missing a difference is one in ``2 ** 64``.
    """
    checksum = F.sum(fingerprint(*columns).cast("decimal(28, 0)"))
    summaries = (
        df.groupBy(*by).agg(
            F.count("*").alias(f"{name}_rows"), checksum.alias(f"{name}_checksum")
        )
        for name, df in tables.items()
    )
    distinct_checksums = F.array_distinct(
        F.array(*(f"{name}_checksum" for name in tables))
    )
    identical = (F.size(distinct_checksums) == 1).alias("identical")
    return _align_counts(summaries, by).select(
        *by, *(f"{name}_rows" for name in tables), identical
    )


def _align_counts(counts: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge separately computed counts into one row per group, filling missing counts with 0."""
    unioned = union_by_name(counts, fill_missing=True)
    count_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in count_cols)
    )
