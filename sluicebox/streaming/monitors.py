"""Live data quality metrics: streaming aggregations whose state grows with time, not row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.intervals import bucket_events, sessionize_buckets
from sluicebox.operators.scorecards import scorecard
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.queries import await_queries, start_aggregate_upsert
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import stream_trips

LIVE_SCORECARD = "live_scorecard"
HOURLY_QUALITY = "hourly_quality"
FAILURE_SLOTS = "failure_slots"

BY_ZONE = ["pickup_zone_id"]
BURST_GAP_SECONDS = 30 * 60


def start_scorecard_stream(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> StreamingQuery:
    """Maintain a stored scorecard per load time, even when a load spans several micro-batches."""
    scorecard_df = scorecard(trips, get_trip_rules(limits), by=["ingestion_ts"])
    keys = ["ingestion_ts", "rule_name"]
    return start_aggregate_upsert(
        scorecard_df, warehouse, LIVE_SCORECARD, keys, "ingestion_ts", every
    )


def stream_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Count each rule's failures per load time as rows arrive."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_scorecard")
    await_queries(
        start_scorecard_stream(stream_trips(spark, data_dir), warehouse, limits=limits)
    )
    return warehouse.read(LIVE_SCORECARD)


def start_hourly_quality_stream(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> StreamingQuery:
    """Upsert quality metrics per vendor and pickup hour. Late rows update their original window."""
    rules = get_trip_rules(limits)
    windowed_df = trips.groupBy(F.window("pickup_ts", "1 hour"), "vendor_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(rules.any_fails).alias("invalid_rows"),
        F.avg(F.when(rules.is_valid, F.col("passenger_count"))).alias("avg_passengers"),
    )
    hourly_df = windowed_df.select(
        F.col("window.start").alias("window_start"), *windowed_df.columns[1:]
    )
    keys = ["window_start", "vendor_id"]
    return start_aggregate_upsert(
        hourly_df, warehouse, HOURLY_QUALITY, keys, "window_start", every
    )


def stream_hourly_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Monitor volume, invalid rows and occupancy per vendor in hourly windows of pickup time."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_hours")
    await_queries(
        start_hourly_quality_stream(
            stream_trips(spark, data_dir), warehouse, limits=limits
        )
    )
    return warehouse.read(HOURLY_QUALITY)


def start_failure_bursts_stream(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> StreamingQuery:
    """Aggregate invalid rows by zone and 30-minute bucket for ``get_current_bursts``.

    A session window would send all rows of a busy zone to one task and does not support update mode.
    """
    non_null_df = trips.filter("pickup_ts IS NOT NULL AND pickup_zone_id IS NOT NULL")
    invalid_df = non_null_df.filter(get_trip_rules(limits).any_fails)
    buckets_df = bucket_events(invalid_df, BY_ZONE, "pickup_ts", BURST_GAP_SECONDS)
    return start_aggregate_upsert(
        buckets_df, warehouse, FAILURE_SLOTS, [*BY_ZONE, "slot"], "first_ts", every
    )


def get_current_bursts(warehouse: Warehouse, min_rows: int = 2) -> DataFrame:
    """Return the bursts as of the last batch, including open ones. A late row can merge two bursts."""
    bursts_df = sessionize_buckets(
        warehouse.read(FAILURE_SLOTS), BY_ZONE, BURST_GAP_SECONDS
    )
    incidents_df = bursts_df.filter(F.col("events") >= min_rows)
    return incidents_df.toDF(
        *BY_ZONE, "first_pickup_ts", "last_pickup_ts", "invalid_rows"
    )


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Sessionize incoming invalid rows into incidents per zone, with a maximum gap of 30 minutes."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_bursts")
    await_queries(
        start_failure_bursts_stream(
            stream_trips(spark, data_dir), warehouse, limits=limits
        )
    )
    return get_current_bursts(warehouse)
