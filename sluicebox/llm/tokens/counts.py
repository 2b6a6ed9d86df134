"""Compute exact token counts for every prefix of a text by dynamic programming.

Within a word, a prefix's count is one plus the count of that prefix without its last token. Adding
the counts of the preceding words gives the count for a prefix of the text. Truncation and token
budget queries are then table lookups, and token ids are never materialized.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName
from sluicebox.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from sluicebox.llm.frames import DOC_ID, map_texts_chunked
from sluicebox.llm.tokens.encoding import BLOCK_BYTES, Encoder, find_special_tokens
from sluicebox.llm.tokens.trie import WordTrie
from sluicebox.llm.tokens.vocabulary import Vocabulary
from sluicebox.llm.tokens.words import SPACE, WordBatch, to_code_points

# When truncated, these contractions split into an apostrophe and a letter.
LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    budgets: Sequence[int] = (),
    text: str = "text",
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute each document's ``n_tokens`` and its truncation length per budget, ``fitting_chars``.

    This is the length, in code points, of the longest prefix that fits the token budget when
    encoded on its own. A null or empty text has no tokens and a truncation length of 0.
    """
    counter = PrefixCounter(vocabulary)
    if any(budget < 0 for budget in budgets):
        raise ValueError("a budget cannot be negative")

    def count_block(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for tables in counter.tables(texts):
            totals = [table[-1] if len(table) else 0 for table in tables]
            truncation_lengths = [
                [
                    np.flatnonzero(table <= budget).max(initial=-1) + 1
                    for budget in budgets
                ]
                for table in tables
            ]
            yield [
                pa.array(totals, pa.int64()),
                pa.array(truncation_lengths, pa.list_(pa.int64())),
            ]

    result_schema = "n_tokens long, fitting_chars array<long>"
    return map_texts_chunked(docs, count_block, result_schema, text, keep, BLOCK_BYTES)


def prefix_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute each document's ``prefix_tokens`` table, which can be stored for later queries.

    The n-th element is the token count of the first n code points, so a null or empty text has an
    empty table. ``tokens_in_prefix`` and ``longest_prefix_within`` query it in plain SQL.
    """
    counter = PrefixCounter(vocabulary)

    def build_tables(texts: pa.Array) -> Iterator[list[pa.Array]]:
        return (
            [pa.array(tables, pa.list_(pa.int32()))] for tables in counter.tables(texts)
        )

    return map_texts_chunked(
        docs, build_tables, "prefix_tokens array<int>", text, keep, BLOCK_BYTES
    )


def tokens_in_prefix(table: ColumnOrName, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or the whole text if shorter."""
    return F.coalesce(
        F.get(table, F.least(F.lit(n_chars), F.size(table)) - 1), F.lit(0)
    )


def longest_prefix_within(table: ColumnOrName, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix that fits a token budget.

    The search runs from the end, because a longer prefix can have fewer tokens than a shorter one.
    """
    reverse_position = F.array_position(
        F.transform(F.reverse(table), lambda count: count <= budget), True
    )
    return F.coalesce(
        F.size(table) + 1 - F.nullif(reverse_position, F.lit(0)), F.lit(0)
    )


class PrefixCounter:
    """Builds prefix token count tables for the texts of one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.marks_word_ends:
            raise ValueError(
                "prefix counts need a tokenizer that does not normalize its texts"
            )
        self._vocabulary = vocabulary
        self._encoder = Encoder(vocabulary)

    def tables(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Yield the token counts of each text's first 1, 2, ... code points, in small batches."""
        words, batches = self._encoder.splitter.distinct_words(texts)
        word_prefix_counts, offsets = self._word_tables(words)
        lengths = np.diff(offsets)
        totals = word_prefix_counts[offsets[1:] - 1]
        needs_recount = np.array(pc.is_in(words, pa.array(LONG_CONTRACTIONS)))
        needs_recount[list(find_special_tokens(words, self._vocabulary))] = True
        for batch in batches:
            n_chars = lengths[batch.words]
            starts = lengths_to_offsets(n_chars)
            token_offsets = lengths_to_offsets(totals[batch.words]).astype(np.int32)
            counts = np.zeros(starts[-1] + 1, np.int32)
            counts[1:] = word_prefix_counts[
                concat_ranges(offsets[batch.words], n_chars)
            ]
            counts[1:] += np.repeat(token_offsets[:-1], n_chars)
            self._mend(
                counts, batch, starts, np.flatnonzero(needs_recount[batch.words])
            )
            spans = pairwise(starts[batch.offsets].tolist())
            yield [counts[start + 1 : end + 1] - counts[start] for start, end in spans]

    def _word_tables(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token counts after every code point, as a flat array with offsets."""
        token_lengths = self._encoder.matcher.token_lengths
        counts = [0]
        counts_by_byte = array("i")
        for prefix_length, last_tokens in WordTrie(
            words, self._encoder.matcher
        ).last_tokens():
            del counts[prefix_length + 1 :]
            for token in last_tokens[prefix_length + 1 :]:
                counts.append(counts[-token_lengths[token]] + 1)
            counts_by_byte.fromlist(counts[1:])
        counts_by_byte, (data, offsets) = np.asarray(
            counts_by_byte, np.int32
        ), get_bytes_and_offsets(words)
        for word_index in find_special_tokens(words, self._vocabulary):
            counts_by_byte[offsets[word_index + 1] - 1] = 1
        non_final_bytes = np.flatnonzero(data & 0xC0 == 0x80) - 1
        return np.delete(counts_by_byte, non_final_bytes), offsets - np.searchsorted(
            non_final_bytes, offsets
        )

    def _mend(
        self,
        counts: np.ndarray,
        batch: WordBatch,
        starts: np.ndarray,
        recount_indices: np.ndarray,
    ) -> None:
        """Recount, in place, the prefixes that split into words differently from the full text.

        These end inside a contraction or special token, or in whitespace that the full text splits
        because of the following word. At most their last two words differ.
        """
        joined = "".join(batch.texts.to_pylist())
        is_space = self._encoder.splitter.classes(to_code_points(joined)) == SPACE
        boundaries = starts[1:-1]
        split_space_ends = (
            boundaries[is_space[boundaries - 1] & is_space[boundaries]] + 1
        )
        mid_word_ends = concat_ranges(
            starts[recount_indices] + 1,
            starts[recount_indices + 1] - starts[recount_indices] - 1,
        )
        ends = np.concatenate([split_space_ends, mid_word_ends])
        if not len(ends):
            return
        word_indices = np.searchsorted(starts, ends) - 1
        first_word_indices = batch.offsets[
            np.searchsorted(batch.offsets, word_indices, side="right") - 1
        ]
        suffix_starts = starts[np.maximum(word_indices - 1, first_word_indices)]
        suffixes = [
            joined[start:end]
            for start, end in zip(suffix_starts.tolist(), ends.tolist())
        ]
        counts[ends] = counts[suffix_starts] + self._totals(pa.array(suffixes))

    def _totals(self, texts: pa.Array) -> np.ndarray:
        words, batches = self._encoder.splitter.distinct_words(texts)
        word_prefix_counts, offsets = self._word_tables(words)
        totals = word_prefix_counts[offsets[1:] - 1]
        return np.concatenate(
            [
                np.diff(lengths_to_offsets(totals[batch.words])[batch.offsets])
                for batch in batches
            ]
        )
