"""Serve trusted trips to SQL users through a view."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.functions.times import TimestampLike, instant, now
from sluicebox.plans.layers import stages
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.layers import trusted_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import read_trips

MONTHLY_SUMMARY_SQL = """
    SELECT pickup_month, count(*) AS trips, round(avg(total_amount), 2) AS avg_ticket
    FROM IDENTIFIER(:view)
    GROUP BY ALL
    ORDER BY pickup_month
"""

DAILY_VENDOR_METRICS_SQL = """
    SELECT date_from_unix_date(floor(unix_seconds(pickup_ts) / 86400)) AS pickup_date,
           vendor_id,
           count(*) AS trip_count,
           round(sum(total_amount), 2) AS revenue,
           avg(total_amount) AS avg_ticket,
           avg(passenger_count) AS avg_passengers
    FROM IDENTIFIER(:view)
    WHERE pickup_ts >= :period_start AND pickup_ts < :period_end
    GROUP BY ALL
"""


def query_monthly_summary(spark: SparkSession, view: str) -> DataFrame:
    """Query a view of trusted trips for the trip count and average total amount per month."""
    return spark.sql(MONTHLY_SUMMARY_SQL, {"view": view})


def query_daily_vendor_metrics(
    spark: SparkSession, view: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Query trip count, revenue and averages per UTC day and vendor over ``[start, end)``."""
    period = {"period_start": instant(start), "period_end": instant(end)}
    return spark.sql(DAILY_VENDOR_METRICS_SQL, {"view": view, **period})


def gold_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Write silver, publish the gold table and view, and query the view for a monthly summary."""
    warehouse = warehouse or Warehouse.scratch(spark, "gold")
    trusted_df = trusted_trips(read_trips(spark, data_dir), limits)
    warehouse.replace(stages.SILVER, trusted_df, appendable=True)
    stages.store_gold(warehouse, now())
    return query_monthly_summary(spark, stages.publish_gold_view(warehouse))


def view_period_query(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2023-03-10 12:00",
    end: TimestampLike = "2023-04-20 12:00",
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Query a view of trusted trips for daily vendor metrics over a period.

    The temporary view is not materialized, so the period filter is pushed down to the bronze scan
    and only trips in that period are deduplicated.
    """
    view = "live_trusted_trips"
    trusted_trips(read_trips(spark, data_dir), limits).createOrReplaceTempView(view)
    return query_daily_vendor_metrics(spark, view, start, end)
