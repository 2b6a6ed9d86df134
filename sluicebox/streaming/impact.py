"""Monthly comparison of raw and trusted metrics, updated incrementally as trips arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.combine import union_by_name
from sluicebox.operators.impact import NAIVE, TRUSTED, summarize
from sluicebox.sources.merges import insert_missing
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.queries import await_queries, start_foreach_batch
from sluicebox.trips.layers import get_valid_trips, with_time_features
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS, stream_trips

COUNTED_TRIPS = "counted_trips"
MONTHLY_TOTALS = "monthly_totals"


def start_monthly_totals(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> StreamingQuery:
    """Add each micro-batch's raw rows and new valid trips to the running monthly totals."""

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        valid_df = get_valid_trips(batch_df, limits)
        inserted_df = insert_missing(
            warehouse,
            COUNTED_TRIPS,
            valid_df,
            keys=CORE_COLUMNS,
            time_key="pickup_ts",
            write_id=write_id,
        )
        partial_totals = [_totals(batch_df, NAIVE), _totals(inserted_df, TRUSTED)]
        if warehouse.exists(MONTHLY_TOTALS):
            partial_totals.append(_read_latest_totals(warehouse))
        combined_df = union_by_name(partial_totals, fill_missing=True)
        sum_exprs = (F.sum(name).alias(name) for name in combined_df.columns[1:])
        warehouse.append(
            MONTHLY_TOTALS,
            combined_df.groupBy("pickup_month").agg(*sum_exprs),
            write_id,
        )

    return start_foreach_batch(
        trips.select(*CORE_COLUMNS), warehouse, MONTHLY_TOTALS, write_batch, every
    )


def current_monthly_impact(warehouse: Warehouse) -> DataFrame:
    """Return the latest raw and trusted mean amounts and counts for months with trusted trips."""
    return (
        _read_latest_totals(warehouse)
        .filter("trips_trusted > 0")
        .selectExpr(
            "pickup_month",
            "amount_naive / amounts_naive AS avg_naive",
            "amount_trusted / amounts_trusted AS avg_trusted",
            "trips_naive",
            "trips_trusted",
        )
    )


def stream_monthly_impact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Incrementally update and return the monthly comparison of raw and trusted metrics."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_impact")
    await_queries(
        start_monthly_totals(stream_trips(spark, data_dir), warehouse, limits=limits)
    )
    return current_monthly_impact(warehouse)


def _totals(trips: DataFrame, suffix: str) -> DataFrame:
    measures = {
        "trips": F.count("*"),
        "amount": F.sum("total_amount"),
        "amounts": F.count("total_amount"),
    }
    return summarize(with_time_features(trips), ["pickup_month"], measures, suffix)


def _read_latest_totals(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(MONTHLY_TOTALS, warehouse.last_write(MONTHLY_TOTALS))
