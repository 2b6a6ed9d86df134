"""Spark session creation, temporary config overrides and concurrent action execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000

WRITE_SETTINGS = {
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes a few partitions concurrently and falls back to sorting above this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Keep partition values as written in directory names, without session time zone conversion.
    "spark.sql.legacy.skipTypeValidationOnAlterPartition": "true",
}

RECOMMENDED_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Results do not depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, partition discovery runs one task per directory, which is mostly overhead.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A single run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression dominates planning for large rule sets.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` adds to or overrides them.

    Omit ``master`` under ``spark-submit``. The library also works with any other session.
    """
    builder = SparkSession.builder.appName("sluicebox")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never increases the count.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        num_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_CONF,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values afterwards."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently to make use of idle cores.

    Waits for all actions to finish, then re-raises the first failure in argument order, if any.
    """
    # Apply the settings around the pool so one write cannot reset them while another is running.
    with session_settings(spark, WRITE_SETTINGS), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
