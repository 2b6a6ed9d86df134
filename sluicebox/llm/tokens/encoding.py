"""Encode texts as token ids using a trie of their distinct words, and decode ids back to text.

Neither operation shuffles. Each task builds one trie per block of text, so its memory use is
independent of corpus size, and only the vocabulary is serialized to it.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from sluicebox.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from sluicebox.llm.frames import (
    DOC_ID,
    alias_passthrough,
    column,
    map_texts_chunked,
    restore_passthrough,
)
from sluicebox.llm.tokens.trie import TokenMatcher, WordTrie
from sluicebox.llm.tokens.vocabulary import Vocabulary
from sluicebox.llm.tokens.words import WordSplitter

# Larger blocks share more words and prefixes. A block needs about five times its size in memory.
BLOCK_BYTES = 16 * 1024 * 1024
DECODE_BATCH_ROWS = 256


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Encode each document as ``token_ids``, matching the output of the ``tokenizers`` library.

    No tokens are added or truncated. A special token's string within a text is encoded as that
    token. A null or empty text has no ids.
    """
    encoder = Encoder(vocabulary)

    def encode_block(texts: pa.Array) -> Iterator[list[pa.Array]]:
        return ([id_lists] for id_lists in encoder.token_ids(texts))

    return map_texts_chunked(
        docs, encode_block, "token_ids array<int>", text, keep, BLOCK_BYTES
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Decode lists of token ids, including special tokens, into the text column ``decoded``.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8,
    such as at the end of a truncated list, is replaced with U+FFFD.
    """
    # If the ids are also a passthrough column, send them to the task only once.
    source = encoded.select(
        *alias_passthrough(keep), *([] if ids in keep else [column(ids).alias("_ids")])
    )
    ids_index = [*keep, ids].index(ids)
    schema = StructType(
        [*source.schema.fields[: len(keep)], StructField("decoded", StringType())]
    )
    names = schema.names
    token_bytes = pa.array([*vocabulary.token_bytes(), b""])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                columns = batch.slice(start, DECODE_BATCH_ROWS).columns
                texts = _decode_token_lists(columns[ids_index], token_bytes)
                yield pa.record_batch([*columns[: len(names) - 1], texts], names=names)

    return restore_passthrough(
        source.mapInArrow(decode_batches, schema), keep, ["decoded"]
    )


class Encoder:
    """Encodes the text blocks of one task, reusing the matcher's cache across blocks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    @cached_property
    def splitter(self) -> WordSplitter:
        """The word splitter, created lazily so that it is not serialized with the task."""
        return WordSplitter(self.vocabulary)

    @cached_property
    def matcher(self) -> TokenMatcher:
        """The token matcher, created lazily so that it is not serialized with the task."""
        return TokenMatcher(self.vocabulary)

    def token_ids(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids for a block of texts, in small batches of consecutive texts."""
        words, batches = self.splitter.distinct_words(texts)
        ids, starts, lengths = self._encode_words(words)
        for batch in batches:
            counts = lengths[batch.words]
            offsets = lengths_to_offsets(counts)[batch.offsets]
            yield list_array(ids[concat_ranges(starts[batch.words], counts)], offsets)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each word's start offset and token count."""
        token_lengths = self.matcher.token_lengths
        reversed_ids = array("i")
        ends = array("q")
        for _, last_tokens in WordTrie(words, self.matcher).last_tokens():
            depth = len(last_tokens) - 1
            while depth:
                token = last_tokens[depth]
                reversed_ids.append(token)
                depth -= token_lengths[token]
            ends.append(len(reversed_ids))
        ids = np.array(reversed_ids[::-1], np.int32)
        ends = np.array(ends, np.int64)
        starts = len(ids) - ends
        lengths = np.diff(ends, prepend=0)
        for word_index, token in find_special_tokens(words, self.vocabulary).items():
            ids[starts[word_index]], lengths[word_index] = token, 1
        return ids, starts, lengths


def find_special_tokens(words: pa.Array, vocabulary: Vocabulary) -> dict[int, int]:
    """Map the index of each word that is a special token to its token id."""
    indices = [pc.index(words, name.encode()).as_py() for name in vocabulary.specials]
    return {
        index: token
        for index, token in zip(indices, vocabulary.specials.values())
        if index >= 0
    }


def _decode_token_lists(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode each id list to a string. Invalid ids map to the last entry of ``token_bytes``."""
    sentinel_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
    data, offsets = get_bytes_and_offsets(
        token_bytes.take(np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids))
    )
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = binary_array(data, offsets[list_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
