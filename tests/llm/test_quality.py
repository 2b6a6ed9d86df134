"""Tests that quality statistics match a reference implementation and models are robust to outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm.jobs import document_quality
from sluicebox.llm.quality.mcd import RobustGaussians, chi_square_quantile
from sluicebox.llm.quality.outliers import drop_low_quality, evaluate_quality
from sluicebox.operators.combine import MAX_BROADCAST_BYTES_CONF
from sluicebox.session import session_settings
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_stored_rows,
    split_words,
)


def compute_reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def collect_base_columns(scored):
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return to_multiset(
        collect_rows(scored.select("doc_id", *count_cols, "base_failed"))
    )


def test_statistics_match_reference_for_edge_cases_and_threshold_boundaries(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "#",
        "<",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + n % 9], k=n % 60)) for n in range(400)]
    repetitive_prefix = "v w x y z 1 v w x y z "
    texts += [
        generate_text(9),
        generate_text(10),
        repetitive_prefix + generate_text(38),
        repetitive_prefix + generate_text(39),
    ]
    scored = evaluate_quality(documents(spark, enumerate(texts)))
    assert collect_base_columns(scored) == to_multiset(
        (n, *compute_reference_statistics(text)) for n, text in enumerate(texts)
    )
    assert [compute_reference_statistics(text)[-1] for text in texts[-4:]] == [
        True,
        False,
        True,
        False,
    ]


def test_edge_case_rows_use_base_thresholds_only(odd_docs, no_docs):
    scored = evaluate_quality(odd_docs)
    assert collect_base_columns(scored) == to_multiset(
        (row[0], *compute_reference_statistics(row[1])) for row in EDGE_CASE_ROWS
    )
    assert scored.filter("kept = base_failed OR distance IS NOT NULL").isEmpty()
    assert evaluate_quality(no_docs).isEmpty()


def test_detects_outliers_per_source_with_fallback_for_small_sources(spark, odd_docs):
    def generate_table_text(seed):
        return generate_text(100, seed).replace(" ", " | ")

    clean_rows = [(100 + n, generate_text(100, n), "en", "a") for n in range(200)]
    clean_rows += [(400 + n, generate_table_text(n), "en", None) for n in range(55)] + [
        (500, generate_text(99), "en", "tiny")
    ]
    outlier_rows = [
        (100, generate_table_text(-1), "en", "a"),
        (None, generate_text(100).upper(), "en", "a"),
    ]
    outlier_rows += [
        (501, generate_table_text(-2), "en", "tiny"),
        (502, generate_table_text(-3), "xx", "tiny"),
    ]
    docs = odd_docs.unionByName(
        documents(spark, clean_rows + outlier_rows), allowMissingColumns=True
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES_CONF: "0"}):
        filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    expected = clean_rows + [
        row for row in EDGE_CASE_ROWS if len(split_words(row[1])) == 40
    ]
    actual = collect_rows(
        filtered.filter("doc_id IS DISTINCT FROM 6").select(*docs.columns[:4])
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_recovers_mean_and_covariance_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = 100 * np.array([[4, 3, 0], [3, 4, 1], [0, 1, 2]])
    inliers = rng.multivariate_normal([50, -20, 0], covariance, 4000)
    points = np.vstack([inliers, rng.normal([110, -110, 30], 15, (2000, 3))])
    columns = {"group": [7] * len(points)} | {f"x{i}": points[:, i] for i in range(3)}
    model = RobustGaussians(3).fit(spark.createDataFrame(pa.table(columns))).first()
    precision_matrix = [
        [model[f"p{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)
    ]
    assert [model.m0, model.m1, model.m2] == pytest.approx([50, -20, 0], abs=1.5)
    assert np.linalg.inv(precision_matrix) == pytest.approx(covariance, abs=50)
    assert model.log_det == pytest.approx(-np.linalg.slogdet(precision_matrix)[1])


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.975, 6), (0.5, 2), (0.999, 1))]
    assert actual == pytest.approx([14.449, 1.386, 10.828], abs=0.001)


def test_job_agrees_with_quality_labels(spark, sample_dir):
    scored = document_quality(spark, sample_dir)
    rows = read_stored_rows(sample_dir)
    assert collect_base_columns(scored) == to_multiset(
        (r["doc_id"], *compute_reference_statistics(r["text"])) for r in rows
    )
    predictions = dict(
        collect_rows(scored.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = read_stored_rows(sample_dir, "labels")
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"])) for row in labels
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
