"""Tests that encoding, decoding and token counts (including prefixes) match the ``tokenizers`` library."""

import hashlib
import json
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm.jobs import document_token_counts, token_round_trip
from sluicebox.llm.tokens.counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from sluicebox.llm.tokens.encoding import Encoder, decode, encode
from sluicebox.llm.tokens.trie import TokenMatcher, WordTrie
from sluicebox.llm.tokens.vocabulary import load_vocabulary
from tests.compare import get_physical_plan, collect_rows
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents, read_stored_rows

EDGE_CASE_FRAGMENTS = [
    "a",
    "aaa",
    "the",
    "'",
    "s",
    "re",
    "ll",
    " ",
    " ",
    "\n",
    "\t",
    "1",
    "23",
    "!",
    "é",
    "İ",
]
EDGE_CASE_FRAGMENTS += [
    "Σ",
    "é",
    "\xa0",
    "　",
    "\x1c",
    "\x85",
    "\x00",
    "中",
    "😀",
    "<|",
    "²",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]


def make_edge_case_texts(count):
    rng = Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_vocabulary(vocabulary, texts):
    return pa.concat_arrays(
        list(Encoder(vocabulary).token_ids(pa.array(texts)))
    ).to_pylist()


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_token_ids_match_reference_for_edge_case_texts(request, tokenizer):
    vocabulary, reference_tokenizer = request.getfixturevalue(tokenizer)
    unicode_sample = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000, 7)]))
    texts = [*make_edge_case_texts(3000), unicode_sample, "=" * 999, " " * 999 + "a"]
    assert encode_with_vocabulary(vocabulary, texts) == [
        encode_with_reference(reference_tokenizer, text) for text in texts
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(), min_size=30, max_size=30))
def test_token_ids_match_reference_for_arbitrary_texts(
    byte_tokenizer, word_tokenizer, texts
):
    for vocabulary, reference_tokenizer in (byte_tokenizer, word_tokenizer):
        assert encode_with_vocabulary(vocabulary, texts) == [
            encode_with_reference(reference_tokenizer, text) for text in texts
        ]


def test_trie_visits_shared_prefix_once(byte_tokenizer):
    words = pa.array([b"token", b"tokenize", b"tokens", b"top"])
    traversal = WordTrie(words, TokenMatcher(byte_tokenizer[0])).last_tokens()
    assert [
        (shared_prefix_length, len(path) - 1)
        for shared_prefix_length, path in traversal
    ] == [(0, 5), (5, 8), (5, 6), (2, 3)]


def test_edge_case_rows_round_trip_without_shuffle(odd_docs, no_docs, byte_tokenizer):
    vocabulary, reference_tokenizer = byte_tokenizer
    decoded = decode(
        encode(odd_docs, vocabulary), vocabulary, keep=["doc_id", "token_ids"]
    )
    expected = [
        (doc_id, encode_with_reference(reference_tokenizer, text), text or "")
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(collect_rows(decoded)) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(decoded)
    assert decode(encode(no_docs, vocabulary), vocabulary).isEmpty()


def test_output_column_replaces_passthrough_column_with_same_name(
    odd_docs, byte_tokenizer
):
    encoded = encode(
        odd_docs.limit(1), byte_tokenizer[0], keep=["token_ids", "a.b", "_text"]
    )
    assert encoded.first().asDict() == {
        "a.b": "theirs",
        "_text": "theirs",
        "token_ids": [],
    }


def test_decode_matches_reference_for_truncated_and_unknown_ids(spark, byte_tokenizer):
    vocabulary, reference_tokenizer = byte_tokenizer
    truncated_ids = encode_with_reference(reference_tokenizer, "a😀")[:-1]
    id_lists = spark.createDataFrame(
        [(truncated_ids,), ([64, 99_999, None, -1],), (None,)], "ids array<int>"
    )
    expected_texts = [
        reference_tokenizer.decode(truncated_ids),
        reference_tokenizer.decode([64, 99_999]),
        "",
    ]
    assert collect_rows(decode(id_lists, vocabulary, "ids", keep=[])) == [
        (text,) for text in expected_texts
    ]


def test_prefix_token_counts_match_reference(byte_tokenizer):
    vocabulary, reference_tokenizer = byte_tokenizer
    texts = make_edge_case_texts(1500)
    [count_tables] = PrefixCounter(vocabulary).tables(pa.array(texts))
    for text, prefix_counts in zip(texts, count_tables, strict=True):
        prefixes = (text[: end + 1] for end in range(len(text)))
        assert prefix_counts.tolist() == [
            len(encode_with_reference(reference_tokenizer, prefix))
            for prefix in prefixes
        ]


def test_budget_cutoffs_match_between_direct_count_and_prefix_table(
    spark, byte_tokenizer
):
    vocabulary, reference_tokenizer = byte_tokenizer
    text = "We're internationally  known 😀"
    budgets = [0, 1, 3, 5, 99]
    prefix_counts = [
        len(encode_with_reference(reference_tokenizer, text[:end]))
        for end in range(len(text) + 1)
    ]
    assert prefix_counts != sorted(prefix_counts)
    cutoffs = [
        max(end for end, count in enumerate(prefix_counts) if count <= budget)
        for budget in budgets
    ]
    docs = documents(spark, [(1, text), (2, None)])
    direct_result = count_tokens(docs, vocabulary, budgets)
    assert collect_rows(direct_result) == [
        (1, prefix_counts[-1], cutoffs),
        (2, 0, [0] * 5),
    ]
    lookup_result = prefix_token_counts(docs, vocabulary).select(
        *(
            longest_prefix_within("prefix_tokens", budget).alias(str(budget))
            for budget in budgets
        ),
        *(tokens_in_prefix("prefix_tokens", n_chars) for n_chars in (0, 12, 999)),
    )
    assert collect_rows(lookup_result) == [
        (*cutoffs, 0, prefix_counts[12], prefix_counts[-1]),
        (0,) * 8,
    ]


def test_counts_tokens_for_edge_case_rows(odd_docs, no_docs, byte_tokenizer):
    vocabulary, reference_tokenizer = byte_tokenizer
    expected = [
        (doc_id, len(encode_with_reference(reference_tokenizer, text)), [])
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(collect_rows(count_tokens(odd_docs, vocabulary))) == to_multiset(
        expected
    )
    assert count_tokens(no_docs, vocabulary).isEmpty()


def test_rejects_unsupported_tokenizers(
    no_docs, tmp_path, byte_tokenizer, word_tokenizer
):
    unsupported_config = json.loads(byte_tokenizer[1].to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="not a supported"):
        load_vocabulary("other.json", str(tmp_path))
    with pytest.raises(ValueError, match="normalize"):
        count_tokens(no_docs, word_tokenizer[0])


def test_token_jobs_match_reference_on_full_table(spark, sample_dir, byte_tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_round_trips, expected_counts = [], []
    for row in read_stored_rows(sample_dir):
        doc_id, text, token_ids = (
            row["doc_id"],
            row["text"],
            encode_with_reference(byte_tokenizer[1], row["text"]),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
        )
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 512)
        )
    assert to_multiset(
        collect_rows(token_round_trip(spark, sample_dir))
    ) == to_multiset(expected_round_trips)
    assert to_multiset(
        row[:4] for row in collect_rows(document_token_counts(spark, sample_dir))
    ) == to_multiset(expected_counts)
