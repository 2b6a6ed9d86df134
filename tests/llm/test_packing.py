"""Tests that sequence packing places each token once, leaves no gaps and matches or beats best fit."""

import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from sluicebox.llm.jobs import packed_documents
from sluicebox.llm.packing.genetic import Island, bin_count_lower_bound
from sluicebox.llm.packing.islands import EvolutionConfig, pack, run_epoch
from sluicebox.llm.packing.pieces import assemble_sequences, split_into_pieces
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    read_stored_rows,
    with_conflicting_columns,
)


def expected_chunks(reference_tokenizer, doc_id, text):
    token_ids = np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    )
    for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
        chunk = token_ids[start : start + 4096]
        yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_and_count_tokens(packed, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return each one's token count."""
    token_counts = defaultdict(int)
    placements = packed.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_rows(placements)):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def compute_optimal_bin_count(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        n_bins, remaining = 0, 0
        for length in ordered_lengths:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, permutations(lengths.tolist())))


def make_island(lengths, capacity):
    return Island(np.sort(lengths)[::-1], capacity, np.random.default_rng(0))


def test_small_inputs_pack_optimally_and_respect_lower_bound():
    for lengths in np.random.default_rng(1).integers(15, 70, (40, 7)):
        island = make_island(lengths, 100)
        best, *_ = island.evolve(island.founders(6), 6, 60)
        assert (
            bin_count_lower_bound(lengths, 100)
            <= compute_optimal_bin_count(lengths, 100)
            == len(best.fills)
        )


def test_crossover_yields_valid_packings_and_evolution_beats_best_fit():
    lengths = np.random.default_rng(2).integers(250, 500, 600)
    island = make_island(lengths, 1000)
    initial_population = island.founders(6)
    for parent in initial_population:
        child = island.crossover(initial_population[0], parent)
        assert child.fills.sum() == lengths.sum()
        assert 0 < child.fills.min() <= child.fills.max() <= 1000
    assert len(island.evolve(initial_population, 6, 60)[0].fills) < 0.97 * len(
        initial_population[0].fills
    )


def test_elite_migrates_to_next_island(spark):
    lengths = [4, 4, 3, 3, 3, 3]
    optimal_bins = [0, 1, 0, 0, 1, 1]
    suboptimal_bins = [0, 0, 1, 1, 1, 2]
    rows = [
        (0, island, lengths, suboptimal_bins if island else optimal_bins)
        for island in range(3)
    ]
    schema = "pool long, island int, lengths array<int>, bins array<int>"
    islands = spark.createDataFrame(rows, schema)
    result = run_epoch(islands, 0, 2, 10, EvolutionConfig(children=0))
    assert sorted(row.island for row in result.filter("n_bins = 2").collect()) == [0, 1]


def test_packing_is_deterministic_and_padding_does_not_accumulate_across_pools(spark):
    items = spark.range(2000, numPartitions=2).selectExpr(
        "id", "1 + pmod(hash(id), 300) AS length"
    )
    first_run, second_run = (
        pack(items, evolution=EvolutionConfig(pool_items=100)) for _ in range(2)
    )
    token_counts = validate_and_count_tokens(first_run, 4096)
    assert len(token_counts) <= sum(token_counts) / 4096 + 4
    assert sorted(collect_rows(first_run)) == sorted(collect_rows(second_run))


def test_rows_with_invalid_length_get_null_placement(spark):
    items = spark.createDataFrame([(None,), (0,), (11,), (10,), (10,)], "n int")
    packed = pack(with_conflicting_columns(items), 10, "n")
    assert to_multiset(
        collect_rows(packed.select("n", "offset", "item"))
    ) == to_multiset((n, 0 if n == 10 else None, "theirs") for (n,) in items.collect())
    assert packed.select("sequence_id").distinct().count() == 3


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_docs, no_docs, word_tokenizer
):
    vocabulary, reference_tokenizer = word_tokenizer
    packed = pack(split_into_pieces(odd_docs, vocabulary, end_id=1))
    validate_and_count_tokens(packed, 4096)
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        chunk
        for row in EDGE_CASE_ROWS
        for chunk in expected_chunks(reference_tokenizer, *row[:2])
    )
    assert pack(split_into_pieces(no_docs, vocabulary, end_id=1)).isEmpty()


def test_job_packs_full_table_near_optimally(spark, sample_dir, word_tokenizer):
    packed = packed_documents(spark, sample_dir)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in read_stored_rows(sample_dir)
        for chunk in expected_chunks(word_tokenizer[1], row["doc_id"], row["text"])
    ]
    assert to_multiset(row[:5] for row in collect_rows(packed)) == to_multiset(expected)
    token_counts = validate_and_count_tokens(packed, 4096)
    assert len(token_counts) == pytest.approx(sum(token_counts) / 4096, abs=1.5)
