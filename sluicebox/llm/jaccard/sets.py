"""Reduce documents to the distinct shingle sets that are candidates for the similarity join.

Two sets can be similar only if each shares most of its shingles with some other set. This filter
runs in two passes, both using corpus-wide counts and producing no false negatives: first on a
prefix of about a third of each set, which prunes most documents, then on the remaining full sets.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from sluicebox.llm.frames import map_texts
from sluicebox.llm.shingles import shingle_sets
from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.sources.scratch import materialize, materialized_briefly

ROW_KEY = ("id", "content")
# Extend each prefix by one shingle per this many in the set, which makes the filter more selective.
EXTRA_PREFIX_LENGTH = 10
# The low bits fit row IDs from eight million partitions; the rest, frequency buckets up to 2**42 sets.
TOKEN_ID_BITS = 56
FREQUENCY_BUCKETS_PER_DOUBLING = 3


def min_overlap(size_col: str, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size shares with any similar set."""
    return F.expr(
        f"({size_col} * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
    )


def profile_rows(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Materialize each row's ``node`` ID, set ``size``, set ``digest`` and ``is_candidate`` flag.

    A candidate is the first row of a distinct set whose prefix overlaps enough with other prefixes.
    """
    with materialized_briefly(_with_prefixes(docs, threshold, width)) as profiles:
        first_node = F.min(F.struct(F.isnull("id"), *ROW_KEY, "node"))["node"].alias(
            "first"
        )
        by_digest = profiles.groupBy("digest").agg(
            first_node, F.count("*").alias("rows")
        )
        with_first = profiles.join(
            as_lookup(by_digest.filter("rows > 1").drop("rows")), "digest", "left"
        )
        is_first = F.expr("size > 0 AND (first IS NULL OR first = node)")
        tokens = with_first.filter(is_first).select(
            "node", F.explode("prefix").alias("token")
        )
        token_counts = tokens.groupBy("token").agg(
            F.min("node").alias("node"), F.count("*").alias("n")
        )
        unshared_counts = (
            token_counts.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
        )
        is_candidate = (is_first & F.expr("coalesce(own, 0) <= may_own")).alias(
            "is_candidate"
        )
        joined = with_first.join(unshared_counts, "node", "left")
        return materialize(
            joined.select("node", *ROW_KEY, "size", "digest", is_candidate)
        )


def find_shared_tokens(
    docs: DataFrame, candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each ``node``, its ``size`` and the ``tokens`` it shares with other candidates.

    Tokens are sorted rarest first. ``centrality`` is roughly proportional to the cosine similarity
    between the set and the sum of all sets. Among variants of a text, the original scores highest.
    """

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        return [list_array(*shingle_sets(texts, width))]

    candidate_docs = join_null_safe(
        docs, as_lookup(candidates.select("node", *ROW_KEY)), ROW_KEY
    )
    texts = candidate_docs.select("node", "text").dropDuplicates(["node"])
    sets = map_texts(texts, compute_shingles, "shingles array<long>", "text", ["node"])
    with materialized_briefly(sets) as materialized_sets:
        shingles = materialized_sets.select(
            "node", F.explode("shingles").alias("shingle")
        )
        shared = shingles.join(
            materialize(_assign_token_ids_by_frequency(shingles)), "shingle"
        )
        doc_freq = f"pow(2, shiftright(token, {TOKEN_ID_BITS}) / {FREQUENCY_BUCKETS_PER_DOUBLING})"
        # Repartition first: partial aggregation into lists would not reduce the shuffle size.
        by_node = shared.repartition("node").groupBy("node")
        token_sets = (
            by_node.agg(
                F.sort_array(F.collect_list("token")), F.expr(f"sum({doc_freq})")
            )
            .toDF("node", "tokens", "holders")
            .join(candidates.select("node", "size"), "node")
            .selectExpr("node", "size", "tokens", "holders / sqrt(size) AS centrality")
        )
        return materialize(
            token_sets.filter(F.size("tokens") >= min_overlap("size", threshold))
        )


def _with_prefixes(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Profile each row's shingle set, using its smallest hashes as the ``prefix``.

    At most ``size - min_overlap`` of a set's shingles are missing from a similar set, so a prefix
    ``n`` longer than that contains their ``n`` smallest common hashes. Most of these are also in
    the other set's prefix, which gives ``may_own``, the maximum number of unshared prefix hashes.
    """

    def profile_batch(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_sets(texts, width)
        sizes = np.diff(offsets)
        overlap = -(-sizes * threshold.numerator // threshold.denominator)
        lengths = np.minimum(sizes - overlap + 1 + sizes // EXTRA_PREFIX_LENGTH, sizes)
        digests = [
            hashlib.blake2b(hashes[start:stop], digest_size=16).digest()
            for start, stop in pairwise(offsets.tolist())
        ]
        prefixes = list_array(
            hashes[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )
        max_unshared = lengths - (1 + overlap // EXTRA_PREFIX_LENGTH)
        return [pa.array(sizes), pa.array(digests), prefixes, pa.array(max_unshared)]

    result_schema = "size long, digest binary, prefix array<long>, may_own long"
    profiles = map_texts(docs, profile_batch, result_schema, "text", ROW_KEY)
    return profiles.withColumn("node", F.monotonically_increasing_id())


def _assign_token_ids_by_frequency(shingles: DataFrame) -> DataFrame:
    """Assign each shared shingle a ``token``: frequency bucket in the high bits, ID in the low."""
    repeated = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_bucket = F.floor(FREQUENCY_BUCKETS_PER_DOUBLING * F.log2("count"))
    token = (
        F.shiftleft(frequency_bucket, TOKEN_ID_BITS) + F.monotonically_increasing_id()
    )
    return repeated.select("shingle", token.alias("token"))
