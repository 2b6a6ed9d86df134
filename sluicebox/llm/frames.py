"""Shared Spark helpers for text operators: input and output columns, Arrow batching and joins."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.functions.columns import fingerprint, quoted
from sluicebox.llm.arrays import SLICE_BYTES, iter_batch_slices
from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.session import session_settings
from sluicebox.sources.scratch import materialize

DOC_ID = ("doc_id",)
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. A plain alias could be inlined into a loop."""
    return F.transform(F.array(value), func)[0]


def passthrough_columns(
    keep: Iterable[str], result_columns: Iterable[str]
) -> list[str]:
    """Return the names in ``keep`` that do not collide with a result column, ignoring case."""
    reserved_names = {name.lower() for name in result_columns}
    return [name for name in keep if name.lower() not in reserved_names]


def alias_passthrough(keep: Sequence[str]) -> list[Column]:
    """Alias passthrough columns so they cannot collide with an operator's intermediate columns."""
    return [
        column(name).alias(alias)
        for name, alias in zip(keep, passthrough_aliases(keep))
    ]


def passthrough_aliases(keep: Sequence[str]) -> list[str]:
    """Return the aliases that ``alias_passthrough`` assigns."""
    return [f"_kept_{position}" for position in range(len(keep))]


def restore_passthrough(
    df: DataFrame, keep: Sequence[str], result_columns: Sequence[str]
) -> DataFrame:
    """Select the passthrough columns under their original names, followed by the result columns."""
    aliases = dict(zip(keep, passthrough_aliases(keep)))
    restored_columns = (
        F.col(aliases[name]).alias(name)
        for name in passthrough_columns(keep, result_columns)
    )
    return df.select(*restored_columns, *result_columns)


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = BATCH_BYTES
) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to about ``max_bytes`` for actions run in this context.

    Each running task holds several copies of its batch, all of them outside the JVM heap.
    """
    return session_settings(spark, {ARROW_BATCH_BYTES_KEY: str(max_bytes)})


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    text_column: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of texts to compute the ``result_ddl`` columns, without a shuffle.

    ``func`` receives at most ``slice_bytes`` of text, or a single longer text, and no nulls. This
    bounds task memory regardless of the session's batch size.
    """
    return map_texts_chunked(
        docs, lambda texts: [func(texts)], result_ddl, text_column, keep, slice_bytes
    )


def map_texts_chunked(
    docs: DataFrame,
    func: Callable[[pa.Array], Iterable[Sequence[pa.Array]]],
    result_ddl: str,
    text_column: str,
    keep: Sequence[str],
    slice_bytes: int,
) -> DataFrame:
    """Like ``map_texts``, but ``func`` yields the results for a large slice in chunks of rows."""
    result_schema = StructType.fromDDL(result_ddl)
    keep = passthrough_columns(keep, result_schema.names)
    input_df = docs.select(
        *alias_passthrough(keep), text_or_empty(text_column).alias("_text")
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    output_names = output_schema.names

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offset = 0
        for row_slice in iter_batch_slices(batch["_text"], slice_bytes):
            for result_arrays in func(batch["_text"][row_slice]):
                *passthrough_arrays, texts = batch.slice(
                    offset, len(result_arrays[0])
                ).columns
                offset += len(texts)
                yield pa.record_batch(
                    [*passthrough_arrays, *result_arrays], names=output_names
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(process_batch, batches))
        # The idle worker stays alive, so release memory freed by Arrow and NumPy for later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return restore_passthrough(
        input_df.mapInArrow(process_partition, output_schema), keep, result_schema.names
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` to shared storage and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_columns)), observation.get


def row_key(id_column: str, *content_columns: str) -> dict[str, Column]:
    """Build a composite key: ``id``, plus a ``content`` hash to handle duplicate or null ids."""
    return {
        "id": column(id_column),
        "content": fingerprint(*map(column, content_columns)),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [value.alias(name) for name, value in columns.items()]


def join_on_row_key(
    docs: DataFrame,
    join_key: Mapping[str, Column],
    lookup_df: DataFrame,
    how: str,
    keep: Sequence[str],
) -> DataFrame:
    """Join the documents' aliased passthrough columns to ``lookup_df`` on ``join_key`` (null-safe).

    No text is shuffled as long as ``lookup_df`` is small enough to be broadcast.
    """
    return join_null_safe(
        docs.select(*alias_passthrough(keep), *alias_columns(join_key)),
        as_lookup(lookup_df),
        [*join_key],
        how,
    )


def anti_join_on_row_key(
    docs: DataFrame, join_key: Mapping[str, Column], excluded_keys: DataFrame
) -> DataFrame:
    """Return the documents whose ``join_key`` has no match in ``excluded_keys``."""
    unmatched_df = join_on_row_key(
        docs, join_key, excluded_keys.select(*join_key), "left_anti", docs.columns
    )
    return restore_passthrough(unmatched_df, docs.columns, [])
