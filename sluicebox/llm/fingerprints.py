"""Bottom-k sketches: the ``k`` smallest hashes of a text's word shingles, in ascending order.

A sketch is a uniform sample that is consistent across texts, so two sketches estimate their texts'
overlap (Broder, "On the resemblance and containment of documents", 1997). The sketch of a union is
the bottom-k of the input sketches. With fewer than ``k`` shingles, every estimate is exact.

Only sketching runs in Python; merging two sketches and all estimates are native SQL expressions.
They require the same ``k`` used to build the sketches, and return null for a null sketch.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName
from sluicebox.llm.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from sluicebox.llm.frames import (
    alias_passthrough,
    passthrough_aliases,
    column,
    restore_passthrough,
)
from sluicebox.llm.shingles import SHINGLE_WORDS, shingle_sets

# Gives a standard error of at most 0.044 for Jaccard similarity and 9% for distinct counts.
SKETCH_SIZE = 128
WORDS_PER_CHUNK = 50_000
MAX_HASH = 2**63 - 1


def sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text. The sketch is empty if the text is null or has no words.

    Very long texts are sketched in overlapping chunks and merged, which gives the same result.
    """
    if k < 2:
        raise ValueError("a sketch needs room for at least two hashes")

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sketch_batch(texts[row_slice], k, shingle_words)
                for row_slice in iter_batch_slices(texts)
            ]
        )

    return bottom_k(F.coalesce(text, F.lit("")))


def merge_sketches(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sketch_column: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Aggregate to one ``sketch`` per key, including null keys. Null sketches count as empty.

    Sketches are pre-aggregated map-side before the shuffle, so skewed keys do not overload a task.
    """
    key_aliases = passthrough_aliases(keys)
    input_df = df.select(
        *alias_passthrough(keys), column(sketch_column).alias("sketch")
    )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_aliases)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed_keys.group_by(key_aliases).aggregate([("row", "list")])
            sketches = [
                _bottom_k(batch["sketch"].take(indices.values), k)
                for indices in groups["row_list"]
            ]
            sketches = pa.array(sketches, pa.list_(pa.int64()))
            yield from groups.select(key_aliases).append_column(
                "sketch", sketches
            ).to_batches()

    partial_sketches = input_df.mapInArrow(merge_batches, input_df.schema)
    hashes = partial_sketches.select(
        *key_aliases, F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy(*key_aliases).orderBy(F.asc_nulls_last("hash"))
    )
    smallest_hashes = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    merged_df = smallest_hashes.groupBy(*key_aliases).agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return restore_passthrough(merged_df, keys, ["sketch"])


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Return 1 if both are empty."""
    sample_size = _count_up_to(
        F.array_union(left, right), _hash_threshold(left, right, k)
    )
    return F.when(sample_size == 0, 1.0).otherwise(
        F.try_divide(_intersection_size(left, right), sample_size)
    )


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Return 1 if ``query`` is empty, and null if ``reference`` is so much larger that no hash of
    ``query`` falls within its sampled range.
    """
    containment = F.try_divide(
        _intersection_size(query, reference),
        _count_up_to(query, _hash_threshold(query, reference, k)),
    )
    return F.when((F.array_size(query) == 0) & F.isnotnull(reference), 1.0).otherwise(
        containment
    )


def distinct_shingles(hashes: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    normalized_kth_hash = (
        F.get(hashes, k - 1).cast("decimal(20)") + MAX_HASH + 2
    ).cast("double") / 2.0**64
    return F.coalesce(
        F.round((k - 1) / normalized_kth_hash), F.array_size(hashes)
    ).cast("long")


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a single string, with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def _hash_threshold(left: ColumnOrName, right: ColumnOrName, k: int) -> Column:
    """Return the hash value up to which both sketches contain all of their texts' shingles."""
    return F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(MAX_HASH))


def _count_up_to(hashes: ColumnOrName, threshold: Column) -> Column:
    n_below = (
        F.array_position(F.sort_array(F.concat(hashes, F.array(threshold))), threshold)
        - 1
    )
    return n_below + F.array_contains(hashes, threshold).cast("int")


def _intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.array_size(F.array_intersect(left, right))


def _sketch_batch(texts: pa.Array, k: int, shingle_words: int) -> pa.Array:
    """Sketch a batch of several short texts or a single long text."""
    data, _ = get_bytes_and_offsets(texts)
    if len(data) <= SLICE_BYTES:
        return _sketch_each_text(texts, k, shingle_words)
    chunks = _split_overlapping_chunks(data.tobytes(), shingle_words)
    chunk_sketches = pa.concat_arrays(
        [_sketch_each_text(pa.array([chunk]), k, shingle_words) for chunk in chunks]
    )
    return pa.array([_bottom_k(chunk_sketches, k)], pa.list_(pa.int64()))


def _sketch_each_text(texts: pa.Array, k: int, shingle_words: int) -> pa.Array:
    hashes, offsets = shingle_sets(texts, shingle_words)
    sizes = np.minimum(np.diff(offsets), k)
    return list_array(
        hashes[concat_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)
    )


def _bottom_k(sketches: pa.Array, k: int) -> np.ndarray:
    return np.unique(sketches.flatten().to_numpy())[:k]


def _split_overlapping_chunks(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Split a text so that every shingle lies within a chunk and no chunk is shorter than a shingle."""
    word_pattern = rb"(?:\s*+\S++)"
    chunk_pattern = re.compile(
        rb"(%b{0,%d}+)%b{0,%d}+\s*+"
        % (word_pattern, WORDS_PER_CHUNK, word_pattern, shingle_words - 1)
    )
    match = chunk_pattern.match(text)
    yield match[0]
    while match.end() < len(text):
        match = chunk_pattern.match(text, match.end(1))
        yield match[0]
