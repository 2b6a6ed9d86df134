"""Tests that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from sluicebox.llm.jaccard.components import connected_components
from sluicebox.llm.jaccard.join import (
    SimilarityConfig,
    drop_near_duplicates,
    count_links,
    find_similar_pairs,
    find_similarity_components,
)
from sluicebox.llm.jaccard.rtree import CountTree, IndexedSets
from sluicebox.llm.jaccard.tiles import SET_WEIGHT
from sluicebox.llm.jobs import near_duplicate_documents
from sluicebox.operators.combine import MAX_BROADCAST_BYTES_CONF
from sluicebox.session import session_settings
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    shingles_of,
    read_stored_rows,
)

THRESHOLD = Fraction(4, 5)
SMALL_TILE_WEIGHT = 8 * SET_WEIGHT


def all_links(texts, threshold=THRESHOLD, shingle_words=5):
    shingles_by_id = {
        doc_id: shingles_of(text, shingle_words) for doc_id, text in texts.items()
    }
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingles_by_id.items()), 2
    ):
        if min(len(left_set), len(right_set)) * 2 >= max(
            len(left_set), len(right_set)
        ) * float(threshold):
            intersection_size = len(left_set & right_set)
            union_size = len(left_set) + len(right_set) - intersection_size
            if intersection_size and intersection_size >= threshold * union_size:
                yield left_id, right_id, intersection_size / union_size


def expected_clusters(texts, threshold=THRESHOLD, shingle_words=5):
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id, _ in all_links(texts, threshold, shingle_words):
        merged = components[left_id] | components[right_id]
        components |= dict.fromkeys(merged, merged)
    shingle_counts = {
        doc_id: len(shingles_of(text, shingle_words)) for doc_id, text in texts.items()
    }
    return sorted(
        (doc_id, shingle_counts[doc_id], min(members), len(members))
        for doc_id, members in components.items()
    )


def make_near_duplicate_texts():
    """Generate near-threshold variants, chains, exact duplicates and texts with a shared passage."""
    rng = Random(0)
    texts = ["one two", "ONE  two", "É two", "é two", "", None]
    for seed in range(4):
        words = generate_text(100, seed).split()
        for _ in range(60 if seed == 0 else 10):
            variant = words[: rng.choice([100, 100, 90, 81])]
            for _ in range(rng.randrange(4)):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "y", "z"])
            texts.append(" ".join(variant))
    chain_words = generate_text(400, "chain").split()
    texts += [
        " ".join(chain_words[start : start + 94]) for start in (*range(0, 200, 10), 201)
    ]
    texts += [
        generate_text(60, "passage") + " " + generate_text(n_words, n_words)
        for n_words in range(1, 40)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [
        (SimilarityConfig(), 10**7),
        (SimilarityConfig(tile_tokens=SMALL_TILE_WEIGHT), 0),
        (SimilarityConfig(0.5, 2, SMALL_TILE_WEIGHT), 10**7),
    ],
    ids=["standard", "split cells and no broadcast", "other threshold"],
)
def test_components_match_brute_force(spark, similarity, broadcast_bytes):
    texts = make_near_duplicate_texts()
    with session_settings(spark, {MAX_BROADCAST_BYTES_CONF: str(broadcast_bytes)}):
        actual = find_similarity_components(documents(spark, texts.items()), similarity)
    threshold = Fraction(str(similarity.threshold))
    assert sorted(collect_rows(actual)) == expected_clusters(
        texts, threshold, similarity.shingle_words
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_texts()
    min_id_by_set = {
        shingles_of(text): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = all_links({doc_id: texts[doc_id] for doc_id in min_id_by_set.values()})
    actual = find_similar_pairs(
        documents(spark, texts.items()), SimilarityConfig(tile_tokens=SMALL_TILE_WEIGHT)
    )
    assert sorted(collect_rows(actual)) == sorted(expected)


def test_link_counts_match_brute_force(spark, odd_docs, no_docs):
    extra_rows = list(make_near_duplicate_texts().items())
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    rows = sorted(
        [*extra_rows, *(row[:2] for row in EDGE_CASE_ROWS)],
        key=lambda r: (r[0] is None, r[0]),
    )
    links = all_links({index: text for index, (_, text) in enumerate(rows)})
    link_counts = Counter(index for *endpoints, _ in links for index in endpoints)
    set_ids = {
        shingles_of(text): doc_id
        for doc_id, text in reversed(rows)
        if shingles_of(text)
    }
    expected = [
        (doc_id, set_ids.get(shingles_of(text), doc_id), link_counts[index])
        for index, (doc_id, text) in enumerate(rows)
    ]
    assert to_multiset(
        collect_rows(count_links(docs, SimilarityConfig(tile_tokens=SMALL_TILE_WEIGHT)))
    ) == to_multiset(expected)
    assert count_links(no_docs).isEmpty()


def test_job_matches_brute_force_on_full_table(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir)}
    link_counts = Counter(
        doc_id for *endpoints, _ in all_links(texts) for doc_id in endpoints
    )
    expected = [(*row, link_counts[row[0]]) for row in expected_clusters(texts)]
    assert sorted(collect_rows(near_duplicate_documents(spark, sample_dir))) == expected


def test_job_counts_direct_links_and_exact_duplicates(spark, tmp_path):
    chain_words = generate_text(120, "chain").split()
    texts = [" ".join(chain_words[start : start + 94]) for start in (0, 10, 20, 20)] + [
        "other",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = near_duplicate_documents(spark, str(tmp_path))
    actual = sorted(collect_rows(result.select("doc_id", "component_size", "n_links")))
    assert actual == [(0, 4, 1), (1, 4, 3), (2, 4, 2), (3, 4, 2), (4, 1, 0), (5, 1, 0)]


def test_assigns_component_to_every_edge_case_row(odd_docs, no_docs):
    expected = [
        (row[0], len(shingles_of(row[1])), row[0], EDGE_CASE_ROWS.count(row))
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        collect_rows(find_similarity_components(odd_docs))
    ) == to_multiset(expected)
    assert find_similarity_components(no_docs).isEmpty()


def test_keeps_one_row_per_component_despite_duplicate_ids(spark, odd_docs):
    extra_rows = [
        (9, generate_text(40, 1) + " more"),
        (None, generate_text(40, 1)),
        (8, generate_text(40, 4)),
    ]
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    deduplicated = drop_near_duplicates(docs)
    expected = {row[:2] for row in EDGE_CASE_ROWS if row[0] is not None} | {
        extra_rows[-1]
    }
    assert deduplicated.columns == docs.columns
    assert to_multiset(
        collect_rows(deduplicated.select("doc_id", "text"))
    ) == to_multiset(expected)


def test_tree_search_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (20, 32)).repeat(40, axis=0) + rng.poisson(0.7, (800, 32))
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes)
    for point, size in zip(points[::37], sizes[::37]):
        overlap_bounds = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            5 * overlap_bounds >= 4 * (size + sizes - overlap_bounds)
        )
        assert sorted(tree.search(point, size, THRESHOLD)) == expected.tolist()
        assert len(expected) <= 40


def test_merges_near_duplicate_group_with_single_probe(monkeypatch):
    tokens = np.concatenate(
        [np.delete(np.arange(200), omitted_token) for omitted_token in range(200)]
    )
    indexed_sets = IndexedSets(tokens, np.full(200, 199), np.full(200, 200), THRESHOLD)
    probes = []
    original_links = indexed_sets.links
    monkeypatch.setattr(
        indexed_sets,
        "links",
        lambda *args: probes.append(args) or original_links(*args),
    )
    assert not indexed_sets.merge_classes(np.arange(200), np.arange(200)).any()
    assert len(probes) == 1


def test_long_chain_and_large_star_form_two_components(spark):
    chain_edges = spark.range(300).selectExpr("id AS source", "id + 1 AS target")
    star_edges = spark.range(1000, 1500).selectExpr("id AS source", "2000L AS target")
    sizes = connected_components(chain_edges.union(star_edges)).groupBy("label").count()
    assert sorted(row["count"] for row in sizes.collect()) == [301, 501]
