"""File lineage checks that compare landing files with the rows ingested from them.

A ``listing`` has ``file_path`` and ``modified_ts``; ingested rows have ``source_file`` and
``ingestion_ts``. Rows are aggregated per file before joining, so a large file is not a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.operators.combine import as_lookup

LOAD_KEYS = ["source_file", "ingestion_ts"]


def count_rows_per_source(df: DataFrame) -> DataFrame:
    """Count rows per source file across all of its loads."""
    return df.groupBy("source_file").agg(F.count("*").alias("row_count"))


def find_pending_files(listing: DataFrame, df: DataFrame) -> DataFrame:
    """Return listed files that have no ingested rows."""
    loaded_files = df.select(F.col("source_file").alias("file_path")).distinct()
    return listing.join(loaded_files, "file_path", "left_anti")


def find_missing_or_changed_files(listing: DataFrame, df: DataFrame) -> DataFrame:
    """Return loaded files that are no longer listed or were modified after their last load."""
    loaded_files = df.groupBy("source_file").agg(
        F.max("ingestion_ts").alias("last_ingestion_ts"),
        F.count("*").alias("row_count"),
    )
    finding = F.expr(
        "CASE WHEN file_path IS NULL THEN 'missing' "
        "WHEN modified_ts > last_ingestion_ts THEN 'changed' END AS finding"
    )
    return (
        loaded_files.join(listing, F.col("source_file") == F.col("file_path"), "left")
        .select("source_file", finding, "last_ingestion_ts", "row_count", "modified_ts")
        .filter("finding IS NOT NULL")
    )


def diff_loads(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each reload of a file, count the rows kept, added and removed since the previous load.

    Loads are compared as multisets of ``keys``. Only rows from files with multiple loads are
    shuffled, and they are partitioned by record rather than by file.
    """
    file_window = Window.partitionBy("source_file").orderBy("ingestion_ts")
    loads = (
        df.select(*LOAD_KEYS)
        .distinct()
        .withColumn("earlier", F.lag("ingestion_ts").over(file_window))
        .withColumn("later", F.lead("ingestion_ts").over(file_window))
        .filter("earlier IS NOT NULL OR later IS NOT NULL")
    )
    # Emit each row twice: as new in its own load's diff and as old in the next load's diff.
    stack_expr = F.expr(
        "stack(2, ingestion_ts, earlier, true, later, ingestion_ts, false) "
        "AS (ingestion_ts, previous_ingestion_ts, is_new)"
    )
    diff_keys = [*LOAD_KEYS, "previous_ingestion_ts"]
    record_counts = (
        df.join(as_lookup(loads), LOAD_KEYS)
        .select("source_file", *keys, stack_expr)
        .dropna(subset=diff_keys)
        .groupBy(*diff_keys, *keys)
        .agg(F.expr("count_if(is_new) AS new"), F.expr("count_if(NOT is_new) AS old"))
    )
    return record_counts.groupBy(*diff_keys).agg(
        F.expr("sum(least(new, old)) AS rows_kept"),
        F.expr("sum(new - least(new, old)) AS rows_added"),
        F.expr("sum(old - least(new, old)) AS rows_removed"),
    )
