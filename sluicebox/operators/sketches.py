"""Compact, mergeable sketches for distinct counts, quantiles and set membership."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName, fingerprint
from sluicebox.operators.combine import estimate_max_broadcast_rows

# With 16 bits per key and 6 bits set for each, the false positive rate is about 0.4%.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6

MERGE_SALT_BUCKETS = 256


class Sketch(NamedTuple):
    """A pair of aggregates: one builds a sketch from rows, the other merges a sketch column."""

    of_rows: Column
    merge: Callable[[str], Column]


def distinct_sketch(
    columns: Sequence[ColumnOrName], where: Column | None = None, precision: int = 14
) -> Sketch:
    """Define a HyperLogLog sketch of distinct combinations of ``columns``, including nulls.

    It uses about ``2 ** precision`` bytes, with a standard error of ``1.04 / sqrt(2 ** precision)``.
    """
    row_hash = (
        fingerprint(*columns) if where is None else F.when(where, fingerprint(*columns))
    )
    return Sketch(F.hll_sketch_agg(row_hash, precision), F.hll_union_agg)


def quantile_sketch(column: ColumnOrName, size: int = 16_384) -> Sketch:
    """Define a KLL sketch (Karnin, Lang and Liberty 2016) that retains about ``3 * size`` values.

    The normalized rank error is below ``3 / size`` with 99% confidence.
    """
    return Sketch(F.kll_sketch_agg_double(column, size), F.kll_merge_agg_double)


def build_group_sketches(
    df: DataFrame, keys: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Compute the sketches and an exact ``row_count`` for each group.

    Each task produces a partial sketch per group. These are merged within salt buckets first, so
    that a single task does not have to read every partial sketch of a large group.
    """
    partial_sketches = (
        df.withColumn("_lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy(*keys, "_lane")
        .agg(
            F.count("*").alias("_rows"),
            *(s.of_rows.alias(n) for n, s in sketches.items()),
        )
    )
    merge_exprs = (sketch.merge(name).alias(name) for name, sketch in sketches.items())
    return partial_sketches.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), *merge_exprs
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the keys, as a table with one 64-bit word per four keys.

    All bits for a key are in one word (a blocked Bloom filter; Putze, Sanders and Singler 2007).
    It can therefore be built with an aggregation and probed with an equi-join, and does not need
    to fit on a single machine.
    """
    hashes = df.select(fingerprint(*keys).alias("_hash"))
    num_distinct_keys = hashes.agg(F.approx_count_distinct("_hash")).first()[0]
    num_words = num_distinct_keys // KEYS_PER_WORD + 1
    return hashes.groupBy(F.pmod("_hash", num_words).alias("word")).agg(
        F.bit_or(_bloom_bitmask("_hash")).alias("bits"),
        F.lit(num_words).cast("long").alias("words"),
    )


def with_bloom_membership(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in a stored ``build_bloom_filter`` table. No false negatives."""
    metadata = bloom_filter.select("words").first()
    if metadata is None:
        return df.withColumn(flag_col, F.lit(False))
    words = bloom_filter.select(
        F.col("word").alias("_word"), F.col("bits").alias("_bits")
    )
    if metadata.words <= estimate_max_broadcast_rows(df.sparkSession, columns=2):
        words = F.broadcast(words)
    probes = df.withColumn("_hash", fingerprint(*keys)).withColumn(
        "_wanted", _bloom_bitmask("_hash")
    )
    joined = probes.join(
        words, F.pmod("_hash", metadata.words) == F.col("_word"), "left"
    )
    return joined.select(
        *df.columns, F.expr("(_bits & _wanted) <=> _wanted").alias(flag_col)
    )


def _bloom_bitmask(hash_col: str) -> Column:
    """Build the key's 64-bit mask from a second hash, independent of the word index."""
    bits = (
        F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64({hash_col}), {6 * index}) & 63))"
        )
        for index in range(BITS_SET_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
