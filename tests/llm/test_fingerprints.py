"""Tests that bottom-k sketches are exact for small sets, approximate large ones and merge losslessly."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicebox.llm.fingerprints import (
    SKETCH_SIZE,
    estimate_containment,
    distinct_shingles,
    merge_sketches_by_key,
    merge_sketches,
    estimate_jaccard,
    sketch,
)
from sluicebox.llm.jobs import source_fingerprints
from sluicebox.llm.shingles import shingle_sets
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    shingles_of,
    read_stored_rows,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "abcdefgh",
    "\x00",
    "\x1c",
    " ",
    " ",
    " ",
    "\n",
    "\x0b",
]


def compute_bottom_k_sketch(*texts):
    hashes, _ = shingle_sets(pa.array([text or "" for text in texts]))
    return sorted(set(hashes.tolist()))[:SKETCH_SIZE]


def compute_sketch_estimates(spark, pairs):
    texts = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    sketches = texts.select(sketch("a").alias("a"), sketch("b").alias("b"))
    estimate_cols = [
        estimate_jaccard("a", "b"),
        estimate_containment("a", "b"),
        distinct_shingles(merge_sketches("a", "b")),
    ]
    return collect_rows(sketches.select(*estimate_cols))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=2,
        max_size=2,
    )
)
def test_hashes_map_one_to_one_to_shingles(texts):
    hashes, (_, split_offset, _) = shingle_sets(pa.array(texts))
    left_shingles, right_shingles = map(shingles_of, texts)
    assert (split_offset, len(hashes) - split_offset) == (
        len(left_shingles),
        len(right_shingles),
    )
    assert len(set(hashes)) == len(left_shingles | right_shingles)


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        ("a b c d e f g", "B C D E F G H I"),
        ("a b", "a"),
        (None, ""),
        ("", "a"),
        ("a", ""),
    ]
    assert compute_sketch_estimates(spark, pairs) == [
        (2 / 5, 2 / 3, 5),
        (0.0, 0.0, 2),
        (1.0, 1.0, 0),
        (0.0, 1.0, 1),
        (0.0, 0.0, 1),
    ]


def test_estimates_are_accurate_and_unbiased_for_large_sets(spark):
    word_lists = (generate_text(4004, seed).split() for seed in range(40))
    actual = compute_sketch_estimates(
        spark,
        [(" ".join(words[:2004]), " ".join(words[1000:])) for words in word_lists],
    )
    for estimates, expected, std_error in zip(
        zip(*actual), (0.25, 0.5, 4000), (0.035, 0.06, 360)
    ):
        assert max(abs(estimate - expected) for estimate in estimates) < 4 * std_error
        assert sum(estimates) / len(estimates) == pytest.approx(
            expected, abs=std_error / 2
        )


def test_sketches_edge_case_rows_and_merges_by_key(odd_docs, no_docs):
    def with_sketch(docs):
        return docs.withColumn("sketch", sketch(F.col("text")))

    doc_sketches = collect_rows(with_sketch(odd_docs).select("doc_id", "sketch"))
    assert to_multiset(doc_sketches) == to_multiset(
        (doc_id, compute_bottom_k_sketch(text)) for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    expected_by_source = {
        source: compute_bottom_k_sketch(
            *(row[1] for row in EDGE_CASE_ROWS if row[3] == source)
        )
        for source in (None, "a", "b")
    }
    assert (
        dict(collect_rows(merge_sketches_by_key(with_sketch(odd_docs), ["source"])))
        == expected_by_source
    )
    assert merge_sketches_by_key(with_sketch(no_docs), ["source"]).isEmpty()


def test_job_estimates_distinct_shingles_per_source(spark, sample_dir):
    shingles_by_source = {}
    for row in read_stored_rows(sample_dir):
        shingles_by_source.setdefault(row["source"], set()).update(
            shingles_of(row["text"])
        )
    actual = {
        source: count
        for source, count, _ in collect_rows(source_fingerprints(spark, sample_dir))
    }
    assert actual == pytest.approx(
        {source: len(shingles) for source, shingles in shingles_by_source.items()},
        rel=0.36,
    )
