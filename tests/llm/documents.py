"""Synthetic documents and reference implementations of word splitting and shingling."""

import re
import string
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed ing ly wh ou".split(),
    "de": "sch ung ein ver keit ge ä ü tz pf lich ach".split(),
    "fr": "eau oi é è que ment aux ai ç elle ier tre".split(),
}
CONFLICTING_COLUMNS = """_kept_0 _kept_1 _text id content size node label token tokens count group groups x0
    item pool piece pieces length offset slot shard host votes language spans kept n_words sketch
    n_tokens token_ids component column_1 was_null a.b""".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words, seed=0, lang="en"):
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = Random(f"{seed} {lang}")
    separators = rng.choices([" ", ". ", ".\n"], [30, 2, 1], k=n_words)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in separators
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


LONG_TEXT = generate_text(120_000, "long")
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n", "en", None),
    (4, generate_text(40, 1), None, "a"),
    (5, generate_text(40, 2), "en", "a"),
    (5, generate_text(40, 2), "en", "a"),
    (5, generate_text(40, 3), "en", "b"),
    (None, generate_text(40, 4), "en", "b"),
    (6, LONG_TEXT, "en", "a"),
    (7, "x" * 70_000, "en", "a"),
    (-(2**63), "Ünï 中文 😀\x00 <|endoftext|> it's", "en", "a"),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)``; lang and source are optional."""
    records = [
        dict(zip(SCHEMA.names, (*row, *("en", "a")[len(row) - 2 :]))) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(2)


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_stored_rows(data_dir, table="documents"):
    """Read a table's rows from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(rows):
    """Return a multiset of rows for order-independent comparison, converting lists to tuples."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text, width=5):
    """Return the set of shingles in ``text``, each as a tuple of words."""
    words = split_words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)
