"""Match refunds to their charges in a stream of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.times import DAY_SECONDS
from sluicebox.operators.reversals import pair_reversals
from sluicebox.sources.merges import insert_missing, prune_to_batch
from sluicebox.sources.warehouse import WRITE_ID, Warehouse, drop_layout_columns
from sluicebox.streaming.queries import (
    await_queries,
    get_previous_write_id,
    start_foreach_batch,
)
from sluicebox.trips.schema import REFUND_KEY, stream_trips

POSTINGS = "postings"
REFUND_MATCHES = "refund_matches"

POSTING_COLUMNS = (*REFUND_KEY, "total_amount", "ingestion_ts")


def start_refund_matching_stream(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_days_apart: int = 30,
) -> StreamingQuery:
    """Write each refund-charge pair exactly once, regardless of arrival order.

    A posting is a distinct charge or refund with its load time. Each is stored once, and each batch
    appends the pairs with at least one new posting. A stream-stream join would keep every charge
    in state indefinitely, because a watermark cannot be used without dropping late matches.
    """

    def match_refunds(refunds_df: DataFrame, charges_df: DataFrame) -> DataFrame:
        max_gap_seconds = max_days_apart * DAY_SECONDS
        return pair_reversals(
            refunds_df,
            charges_df,
            REFUND_KEY,
            "total_amount",
            "ingestion_ts",
            max_gap_seconds,
        )

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        new_df = insert_missing(
            warehouse,
            POSTINGS,
            batch_df,
            keys=POSTING_COLUMNS,
            time_key="pickup_ts",
            write_id=write_id,
        )
        if get_previous_write_id(write_id):
            existing_df = warehouse.read_with_layout(POSTINGS).filter(
                F.col(WRITE_ID) != write_id
            )
            candidates_df = drop_layout_columns(
                prune_to_batch(existing_df, new_df, "pickup_ts", REFUND_KEY)
            )
            matches_df = match_refunds(new_df, new_df.union(candidates_df)).union(
                match_refunds(candidates_df, new_df)
            )
        else:
            matches_df = match_refunds(new_df, new_df)
        warehouse.append(REFUND_MATCHES, matches_df, write_id)

    eligible_df = trips.filter(
        "pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND total_amount != 0"
    )
    return start_foreach_batch(
        eligible_df.select(*POSTING_COLUMNS),
        warehouse,
        REFUND_MATCHES,
        write_batch,
        every,
    )


def stream_refund_matching(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream trips and match refunds to charges loaded within 30 days of them."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_refunds")
    await_queries(
        start_refund_matching_stream(stream_trips(spark, data_dir), warehouse)
    )
    return warehouse.read(REFUND_MATCHES)
