"""Tests that shard assignment is balanced, stable and shuffle-free."""

from collections import Counter
from operator import itemgetter

import pytest

from sluicebox.llm.jobs import document_shards
from sluicebox.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.compare import get_physical_plan, collect_rows
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, read_stored_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(make_shard_names(64))
    assert set(Counter(lookup_table).values()) == {1024, 1025}
    assert build_lookup_table(reversed(make_shard_names(64))) == lookup_table


def test_allocates_slots_in_proportion_to_weights():
    assert Counter(build_lookup_table({"large": 3, "small": 1}, 401)) == {
        "large": 301,
        "small": 100,
    }


def test_adding_shard_reassigns_few_slots():
    before = build_lookup_table(make_shard_names(64))
    after = build_lookup_table(make_shard_names(65))
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 65


@pytest.mark.parametrize(
    ("shards", "size"),
    [("ab", 100), ("ab", 2**31 - 1), ("", 7), ("abc", 2), ({"a": 0}, 7)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_sharded_by_key_only(odd_docs):
    lookup_table = build_lookup_table(make_shard_names(5), 101)
    sharded = assign_shards(odd_docs, lookup_table)
    assert sorted(sharded.columns) == sorted(odd_docs.columns)
    assert "hashpartitioning" not in get_physical_plan(sharded)
    assignments = collect_rows(sharded.select("doc_id", "slot", "shard"))
    assert Counter(doc_id for doc_id, _, _ in assignments) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)
    ids_only = odd_docs.select("doc_id").distinct()
    assert set(collect_rows(assign_shards(ids_only, lookup_table))) == set(assignments)


def test_empty_input_writes_no_shards(no_docs, tmp_path):
    sharded = assign_shards(no_docs, build_lookup_table("ab", 7))
    assert write_shards(sharded, str(tmp_path / "shards")).isEmpty()


def test_job_writes_each_document_to_its_shard_once(spark, sample_dir, tmp_path):
    assignments = document_shards(
        spark, sample_dir, 4, str(tmp_path / "shards.parquet")
    )
    written_rows = read_stored_rows(tmp_path, "shards")
    get_assignment = itemgetter("doc_id", "slot", "shard")
    get_content = itemgetter("doc_id", "text")
    assert to_multiset(collect_rows(assignments)) == to_multiset(
        map(get_assignment, written_rows)
    )
    assert to_multiset(map(get_content, written_rows)) == to_multiset(
        map(get_content, read_stored_rows(sample_dir))
    )
    shard_sizes = Counter(row["shard"] for row in written_rows)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(make_shard_names(4), len(written_rows) / 4), rel=0.2
    )
