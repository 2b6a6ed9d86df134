"""Vectorized word shingle hashing over blocks of texts.

Words are split on ASCII whitespace, and ``A`` to ``Z`` are lowercased. A shingle is ``width``
consecutive words. A text with fewer words has one shingle, and a text without words has none.
Shingles are compared by 64-bit hash; the collision probability between two 10,000-word texts is
about 1 in 10**11.
"""

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    hashes, offsets = _shingle_hashes(*_word_hashes(texts), width)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    uint64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA)

    # Sum the hashes of a word's 8-byte chunks, each salted with its distance from the word's end.
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets)


def _shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    # Zero-pad each text so that one with fewer than ``width`` words still fills a window.
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    windows = np.zeros(max(len(padded) - width, 0), np.uint64)
    for position in range(width):
        windows *= GOLDEN_GAMMA
        windows += padded[position : position + len(windows)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_starts = offsets[:-1] + width * np.arange(len(n_words))
    return mix64(windows[concat_ranges(text_starts, n_shingles)]).view(
        np.int64
    ), lengths_to_offsets(n_shingles)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)
