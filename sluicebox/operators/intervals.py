"""Activity gap detection and event sessionization.

Events are pre-aggregated to one row per key and time bucket, so the size of a window partition is
bounded by the number of buckets regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    TimestampLike,
    instant,
    time_bucket,
    within_period,
)
from sluicebox.sources.datasets import from_rows


def find_activity_gaps(
    df: DataFrame,
    key: str,
    expected: Sequence,
    ts: str,
    start: TimestampLike,
    end: TimestampLike,
    min_hours: int,
) -> DataFrame:
    """Find gaps of at least ``min_hours`` UTC clock hours with no rows for each expected key.

    ``start`` and ``end`` must be hour-aligned. Gaps are clipped to that period.
    """
    first_hour, end_hour = (
        int(instant(t).timestamp()) // HOUR_SECONDS for t in (start, end)
    )
    active_hours = (
        df.filter(F.col(key).isin(*expected) & within_period(ts, start, end))
        .select(key, time_bucket(ts, HOUR_SECONDS).alias("hour"))
        .distinct()
    )
    # Sentinels just outside the period bound the first and last gaps, even for keys with no rows.
    sentinels = [
        (value, hour) for value in expected for hour in (first_hour - 1, end_hour)
    ]
    hours = active_hours.union(
        from_rows(df.sparkSession, sentinels, active_hours.schema.toDDL())
    )
    previous_hour = F.lag("hour").over(Window.partitionBy(key).orderBy("hour"))
    gaps = hours.withColumn("silent_from", previous_hour + 1).selectExpr(
        key,
        f"timestamp_seconds(silent_from * {HOUR_SECONDS}) AS gap_start",
        f"timestamp_seconds(hour * {HOUR_SECONDS}) AS gap_end",
        "int(hour - silent_from) AS silent_hours",
    )
    return gaps.filter(F.col("silent_hours") >= min_hours)


def bucket_events(
    df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int
) -> DataFrame:
    """Compute the first and last timestamp and event count per key and ``gap_seconds`` bucket.

    All events in a bucket belong to one session. This is a plain aggregation and works on streams.
    """
    return df.groupBy(*keys, time_bucket(ts, gap_seconds).alias("slot")).agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count("*").alias("events"),
    )


def sessionize_buckets(
    buckets: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge ``bucket_events`` output into sessions, splitting on gaps over ``gap_seconds``."""
    window = Window.partitionBy(*keys).orderBy("slot")
    gap_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(window)
    )
    labeled = buckets.withColumn(
        "_opens", gap_micros > gap_seconds * MICROS_PER_SECOND
    ).withColumn("_burst", F.count_if("_opens").over(window))
    sessions = labeled.groupBy(*keys, "_burst").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
    )
    return sessions.drop("_burst")
