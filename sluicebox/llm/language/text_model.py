"""Naive Bayes language classifier over the byte trigrams of a text's letters."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    list_array,
    iter_batch_slices,
)
from sluicebox.llm.frames import column, map_texts, text_or_empty

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
FIBONACCI_MULTIPLIER = np.uint32(2_654_435_769)
# Expected fraction of a language's trigrams that are unseen in its training examples.
SMOOTHING_WEIGHT = 0.02
# Each byte appears in three trigrams, so log likelihoods are divided by three.
TRIGRAM_OVERLAP = 3

EXAMPLES_PER_LANGUAGE = 1_000
BANDS_PER_UNIT = 16
# Together with BUCKETS, this caps the model sent to each task at 32 MB.
MAX_LANGUAGES = 255


@dataclass(frozen=True)
class TextModel:
    """Log likelihood ratios against random bytes, per language and trigram bucket.

    The last entry in ``languages`` is ``UNDETERMINED``. It represents the random-byte baseline and
    scores highest when a text resembles none of the training examples.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def score(self, docs: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
        """Compute ``n_trigrams`` and per-language ``log_likelihoods`` for each document."""
        # Capture only the array in the closure; serializing self would pull in the whole library.
        log_ratios = self.log_ratios

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            buckets, offsets = hash_trigrams(texts)
            sums = np.zeros((len(texts), len(log_ratios)))
            nonempty = np.flatnonzero(np.diff(offsets))
            for lang_idx, ratios in enumerate(log_ratios[:-1]):
                sums[nonempty, lang_idx] = np.add.reduceat(
                    ratios.take(buckets), offsets[nonempty]
                )
            list_offsets = np.arange(len(texts) + 1) * len(log_ratios)
            return [
                pa.array(np.diff(offsets)),
                list_array(sums.ravel() / TRIGRAM_OVERLAP, list_offsets),
            ]

        result_schema = "n_trigrams long, log_likelihoods array<double>"
        return map_texts(
            docs, score_batch, result_schema, text_col, keep, SLICE_BYTES // 4
        )


def language_code(tag: Column) -> Column:
    """Return the lowercase language code of a tag such as ``en-GB``, or null if it has none."""
    code = F.regexp_extract(
        F.lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1
    )
    return F.when(~code.isin("", UNDETERMINED), code)


def fit_text_model(
    docs: DataFrame,
    label: str = "lang",
    text_col: str = "text",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> TextModel:
    """Fit a model on at most ``examples_per_language`` distinct texts per language in ``label``.

    Examples are sampled deterministically by text hash. Rows with no text or label are ignored.
    """
    labelled = docs.select(language_code(column(label)), text_or_empty(text_col)).toDF(
        "language", "text"
    )
    labelled = labelled.filter("language IS NOT NULL AND text != ''")
    hashed = labelled.withColumn("lot", F.shiftrightunsigned(F.xxhash64("text"), 1))
    thresholds = _compute_sampling_thresholds(
        hashed.select("language", "lot").distinct(), examples_per_language
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"column {label} names more than {MAX_LANGUAGES} languages")

    languages = list(thresholds)
    counts = np.zeros((len(thresholds), BUCKETS))
    if languages:
        threshold_map = F.map_from_arrays(
            F.lit(languages), F.lit(list(thresholds.values()))
        )
        examples = hashed.filter(F.col("lot") <= threshold_map[F.col("language")])
        examples = examples.select("language", "text").distinct()
        partial_counts = examples.mapInArrow(
            _count_trigrams, "language string, bucket long, n long"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        lang_indices = pc.index_in(totals["language"], pa.array(languages)).to_numpy()
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - SMOOTHING_WEIGHT) * frequencies * BUCKETS + SMOOTHING_WEIGHT
    )
    return TextModel(
        [*languages, UNDETERMINED],
        np.vstack([log_ratios, np.zeros(BUCKETS)], dtype="f4"),
    )


def hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centered on each letter byte, returning flat buckets and per-text offsets.

    Case is ignored, and ASCII digits and punctuation are treated as word separators.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    middle = data * ((data >= 0x80) | (data - np.uint8(ord("a")) < 26))
    before = np.insert(middle, 0, 0)
    after = np.append(middle, np.uint8(0))
    before[offsets] = after[offsets] = 0
    packed = (
        before[:-1].astype(np.uint32) << 16 | middle.astype(np.uint32) << 8 | after[1:]
    )
    letter_positions = np.flatnonzero(middle != 0)
    buckets = packed[letter_positions] * FIBONACCI_MULTIPLIER >> 32 - BUCKET_BITS
    return buckets.astype(np.intp), np.searchsorted(letter_positions, offsets)


def _compute_sampling_thresholds(
    hashes: DataFrame, max_examples: int
) -> dict[str, int]:
    """Return a hash cutoff per language that selects close to, but at most, ``max_examples``.

    Languages are returned in sorted order. Hashes are counted in a few hundred log-scale bins to
    avoid sorting a whole language in one task.
    """
    bins = hashes.groupBy("language", F.floor(BANDS_PER_UNIT * F.log1p("lot")))
    histogram = bins.agg(F.min("lot"), F.max("lot"), F.count("*"))
    thresholds, cumulative_counts = {}, Counter()
    for language, _, min_hash, max_hash, count in sorted(histogram.collect()):
        cumulative_counts[language] += count
        thresholds.setdefault(language, min_hash)
        if cumulative_counts[language] <= max_examples:
            thresholds[language] = max_hash
    return thresholds


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            bucket_chunks = (
                hash_trigrams(texts[rows])[0] for rows in iter_batch_slices(texts)
            )
            counts = sum(
                np.bincount(buckets, minlength=BUCKETS) for buckets in bucket_chunks
            )
            nonzero = np.flatnonzero(counts)
            labels = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"language": labels, "bucket": nonzero, "n": counts[nonzero]}
            )
