"""BPE pre-tokenization: split texts into the same words as the tokenizer's regex.

A word is a run of letters, digits, whitespace or other characters, an English contraction, or a
special token. Boundary detection is vectorized to avoid creating a Python object per word.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from sluicebox.llm.arrays import binary_array, lengths_to_offsets, iter_batch_slices
from sluicebox.llm.tokens.vocabulary import Vocabulary

UNKNOWN, LETTER, NUMBER, SPACE, OTHER = range(5)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTION_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
# Latin-1 and common punctuation are already NFC, and their casing is stable across Unicode versions.
NORMALIZATION_REQUIRED_PATTERN = re.compile(r"[^\x00-\xff‐-‧]")


@dataclass(frozen=True)
class WordBatch:
    """A batch of consecutive texts with dictionary-encoded words and per-text word offsets."""

    texts: pa.Array
    words: np.ndarray
    offsets: np.ndarray


class WordSplitter:
    """Pre-tokenizer that splits texts into words for a given vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._drops_spaces = vocabulary.marks_word_ends
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)

    def distinct_words(self, texts: pa.Array) -> tuple[pa.Array, list[WordBatch]]:
        """Return the distinct words in byte order and the texts encoded as indices into them.

        ``texts`` must contain at least one text.
        """
        chunks = [texts[rows] for rows in iter_batch_slices(texts)]
        words, offsets = zip(*map(self._split, chunks))
        words = pa.chunked_array(words)
        chunk_offsets = lengths_to_offsets([len(chunk) for chunk in words.chunks])
        words = words.dictionary_encode().combine_chunks()
        order = pc.sort_indices(words.dictionary).to_numpy()
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        word_ids = np.split(words.indices.to_numpy(), chunk_offsets[1:-1])
        batches = [
            WordBatch(batch, ranks[ids], bounds)
            for batch, ids, bounds in zip(chunks, word_ids, offsets)
        ]
        return words.dictionary.take(order), batches

    def classes(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, using the ``tokenizers`` Unicode tables."""
        cached = self._classes.take(code_points)
        if cached.all():
            return cached
        uncached = np.unique(code_points[cached == UNKNOWN])
        self._classes[uncached] = OTHER
        for char_class, pattern in CLASS_PATTERNS.items():
            matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for matched, _ in matcher.pre_tokenize_str("".join(map(chr, uncached))):
                self._classes[to_code_points(matched)] = char_class
        return self._classes.take(code_points)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        # Ordinary segments and special tokens alternate within each text.
        segments_by_text = [self._special.split(text) for text in texts.to_pylist()]
        if self._drops_spaces:
            for segments in segments_by_text:
                segments[::2] = map(self._normalize, segments[::2])
        segments = [segment for parts in segments_by_text for segment in parts]
        is_special = [
            index % 2 for parts in segments_by_text for index in range(len(parts))
        ]
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        text_offsets = offsets[
            lengths_to_offsets([len(parts) for parts in segments_by_text])
        ]

        joined = "".join(segments)
        code_points = to_code_points(joined)
        classes = self.classes(code_points)
        is_start = self._word_beginnings(code_points, classes, offsets)
        for match in CONTRACTION_PATTERN.finditer(joined):
            start, end = match.span()
            if (
                is_start[start]
                and end <= offsets[np.searchsorted(offsets, start, side="right")]
            ):
                is_start[start + 1], is_start[end] = False, True
        for segment in np.flatnonzero(is_special):
            is_start[offsets[segment] + 1 : offsets[segment + 1]] = False
            classes[offsets[segment] : offsets[segment + 1]] = OTHER

        boundaries = np.flatnonzero(is_start)
        words = binary_array(
            np.frombuffer(joined.encode(), np.uint8),
            get_byte_offsets(code_points, boundaries),
        )
        if not self._drops_spaces:
            return words, np.searchsorted(boundaries[:-1], text_offsets)
        keep_mask = classes[boundaries[:-1]] != SPACE
        return words.filter(keep_mask), np.searchsorted(
            boundaries[:-1][keep_mask], text_offsets
        )

    def _word_beginnings(
        self, code_points: np.ndarray, classes: np.ndarray, segment_offsets: np.ndarray
    ) -> np.ndarray:
        is_start = np.ones(len(code_points) + 1, bool)
        is_start[1:-1] = classes[1:] != classes[:-1]
        if self._drops_spaces:
            is_start[:-1] |= classes == NUMBER
        else:
            # Split off the last whitespace character before a word; a space (0x20) joins that word.
            is_start[segment_offsets] = False
            is_last_space = is_start[1:] & (classes == SPACE)
            is_start[:-1] |= is_last_space
            is_start[1:] &= ~(is_last_space & (code_points == 0x20))
        is_start[segment_offsets] = True
        return is_start

    def _normalize(self, text: str) -> str:
        if NORMALIZATION_REQUIRED_PATTERN.search(text):
            return self._normalizer.normalize_str(text)
        return text.lower()


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def get_byte_offsets(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert ascending positions in ``code_points`` to UTF-8 byte offsets."""
    multibyte = np.flatnonzero(code_points >= 0x80)
    extra_bytes = lengths_to_offsets(
        1 + (code_points[multibyte] >= 0x800) + (code_points[multibyte] >= 0x10000)
    )
    next_indices = np.searchsorted(positions, multibyte, side="right")
    return positions + np.repeat(
        extra_bytes, np.diff(next_indices, prepend=0, append=len(positions))
    )
