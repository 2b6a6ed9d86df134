"""Helpers to start and await streaming queries that write to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluicebox.sources.merges import upsert
from sluicebox.sources.warehouse import Warehouse


class LostCheckpointError(RuntimeError):
    """Raised when a stream's tables were written with a different checkpoint than its current one."""


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, write_id)`` for each micro-batch. Retries reuse the write id.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. A new checkpoint is rejected if the stream has written before, because
    batch ids would restart at 0 and new batches would be skipped as already committed.
    """
    checkpoint = warehouse.checkpoint_folder(stream_name)

    def check_query_id() -> None:
        query_id = warehouse.storage.read_text(f"{checkpoint}/metadata")
        if warehouse.first_known(f"stream-{stream_name}", query_id) != query_id:
            raise LostCheckpointError(
                f"stream {stream_name} has stored rows under another checkpoint; "
                f"restore {checkpoint}, or stream into a new namespace"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            check_query_id()
        write_batch(batch_df, _format_write_id(stream_name, batch_id))

    check_query_id()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def get_previous_write_id(write_id: str) -> str | None:
    """Return the previous batch's write id, or ``None`` for a stream's first batch."""
    stream_name, _, batch_id = write_id.rpartition("-")
    return _format_write_id(stream_name, int(batch_id) - 1) if int(batch_id) else None


def start_aggregate_upsert(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: list[str],
    time_column: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, rewriting only the days that changed."""

    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        upsert(warehouse, table, updates_df, keys, time_column)

    return start_foreach_batch(
        aggregated_df, warehouse, table, upsert_batch, every, output_mode="update"
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _format_write_id(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}-{batch_id:012d}"
