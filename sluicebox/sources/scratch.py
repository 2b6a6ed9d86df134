"""Scratch storage that is shared by all executors and survives executor loss.

Data is written under the cluster's ``spark.checkpoint.dir``. Returned DataFrames read from it
lazily, so most files are not cleaned up here; set a retention policy on that directory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import WRITE_SETTINGS, session_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WAREHOUSE_DIR_CONF = "spark.sql.warehouse.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a directory in the Spark SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir or f"{spark.conf.get(WAREHOUSE_DIR_CONF).rstrip('/')}/scratch"
    ).rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a unique name suitable for a directory, namespace or write id."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space, without creating it."""
    return f"{get_scratch_root(spark)}/sluicebox/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch space and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size.
    """
    return _write_to_folder(df, make_scratch_path(df.sparkSession, "step"))


@contextmanager
def materialized_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Use for large intermediate results."""
    scratch_dir = make_scratch_path(df.sparkSession, "step")
    materialized_df = _write_to_folder(df, scratch_dir)
    try:
        yield materialized_df
    finally:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(
            path, True
        )


def _write_to_folder(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not exist, and read it back."""
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
