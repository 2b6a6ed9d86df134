"""Per-row text statistics for quality filtering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.llm.frames import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
WINDOW_WORDS = 5

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_distinct_words",
)


def text_statistics(text: Column) -> Column:
    """Return a ``select`` expression that expands to ``STATISTIC_COLUMNS`` for a non-null text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 5-gram.
    """

    def compute_statistics(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            F.size(F.array_distinct(words)),
        )
        return F.struct(
            *(n.cast("long").alias(name) for name, n in zip(STATISTIC_COLUMNS, counts))
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.inline(F.zip_with(F.array(words), F.array(lines), compute_statistics))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Most texts have no repeats, so the words are compared only if there are duplicate n-gram hashes.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def count_repeats(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda window_hash, start: F.struct(
                window_hash,
                F.concat_ws(" ", *get_window(start)).alias("words"),
                start.alias("start"),
            ),
        )
        n_covered = evaluate_once(
            evaluate_once(F.sort_array(windows), _find_repeat_starts),
            _count_covered_words,
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            n_covered
        )

    window_end_words = F.slice(words, WINDOW_WORDS, F.size(words))
    return evaluate_once(
        F.transform(window_end_words, lambda _, start: F.xxhash64(*get_window(start))),
        count_repeats,
    )


def _find_repeat_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        previous_words, next_words = (
            F.get(sorted_windows, index + step)["words"] for step in (-1, 1)
        )
        return (window["words"] == previous_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    covered_lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)
