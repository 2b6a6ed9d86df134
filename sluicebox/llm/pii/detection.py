"""Detect and redact PII in a DataFrame of documents. Neither step requires a shuffle."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.crf import BACKGROUND_LABEL, Example, CRFModel, train_crf
from sluicebox.llm.frames import DOC_ID, column, map_texts, text_or_empty
from sluicebox.llm.pii.examples import generate_labelled_sentences
from sluicebox.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from sluicebox.llm.pii.segments import CUES, find_missing_cues, find_candidate_regions

ENTITY_KINDS = (*PATTERN_KINDS, "ssn", "iban", "secret", "name", "address")
LABELS = {kind: label for label, kind in enumerate(ENTITY_KINDS, BACKGROUND_LABEL + 1)}

MAX_EXAMPLES = 3_000
PENALTY = 0.2
ITERATIONS = 50

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PIIModel(CRFModel):
    """A trained CRF and its ``cues``: words that start a run of candidate tokens of any shape."""

    cues: frozenset[str]


def find_personal_data(
    docs: DataFrame,
    model: PIIModel | None = None,
    text_col: str = "text",
    keep_cols: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return each document's PII ``spans``: ``kind``, ``start``, ``end`` and ``by_pattern``.

    Includes all pattern matches, plus any model predictions they do not fully cover. Offsets are
    in code points and end-exclusive. Spans are sorted by start, then in ``ENTITY_KINDS`` order.
    Null or empty text has no spans.
    """
    model = model or default_model()

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        spans = [detect_spans(text, model) for text in texts.to_pylist()]
        return [pa.array(spans, pa.list_(SPAN_TYPE))]

    schema = (
        "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return map_texts(docs, detect_batch, schema, text_col, keep_cols)


def redact(
    docs: DataFrame, model: PIIModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, preserving all other data and nulls.

    Overlapping spans are merged and tagged with the first span's kind.
    """
    model = model or default_model()

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        redacted = (
            _redact_spans(text, detect_spans(text, model)) for text in texts.to_pylist()
        )
        return [pa.array(redacted, pa.string())]

    aliases = [f"column_{position}" for position in range(len(docs.columns))]
    text_alias = aliases[docs.columns.index(text_col)]
    source = docs.toDF(*aliases).withColumn("was_null", F.isnull(text_alias))
    redacted = map_texts(
        source, redact_batch, f"{text_alias} string", text_alias, source.columns
    )
    nulls_restored = redacted.withColumn(
        text_alias, F.when(~F.col("was_null"), F.col(text_alias))
    )
    return nulls_restored.select(*aliases).toDF(*docs.columns)


def fit_model(
    labelled: DataFrame,
    text_col: str = "text",
    spans_col: str = "spans",
    max_examples: int = MAX_EXAMPLES,
) -> PIIModel:
    """Train a model on up to ``max_examples`` labelled texts, sampled by text hash."""
    rows = labelled.select(
        text_or_empty(text_col).alias("text"), column(spans_col).alias("spans")
    )
    sample = rows.orderBy(F.xxhash64("text")).limit(max_examples).collect()
    return _train_model(
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans or []])
        for row in sample
    )


@cache
def default_model() -> PIIModel:
    """Return the default model, trained once per process on built-in synthetic sentences."""
    return _train_model(generate_labelled_sentences(MAX_EXAMPLES))


def predict_spans(text: str, model: PIIModel) -> Iterator[Span]:
    """Yield the entity spans in the model's highest-scoring segmentation of the text."""
    for region in find_candidate_regions(text, model.cues):
        for start, end, label in model.best_path(region.segments()):
            if label != BACKGROUND_LABEL:
                yield Span(ENTITY_KINDS[label - 1], *region.characters(start, end))


def detect_spans(text: str, model: PIIModel) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as described in ``find_personal_data``."""
    spans, is_covered = [], bytearray(len(text))
    for span in find_pattern_spans(text):
        spans.append((*span, True))
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for span in predict_spans(text, model):
        if 0 in is_covered[span.start : span.end]:
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (span[1], LABELS[span[0]], span[2]))


def _redact_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _train_model(labelled: Iterable[tuple[str, list[Span]]]) -> PIIModel:
    annotated = [
        (text, {(span.start, span.end): LABELS[span.kind] for span in spans})
        for text, spans in labelled
    ]
    cues = CUES.union(*(find_missing_cues(text, gold) for text, gold in annotated))
    examples = []
    for text, gold in annotated:
        for region in find_candidate_regions(text, cues):
            segments = list(region.segments())
            token_ranges = {
                region.characters(*segment[:2]): segment[:2] for segment in segments
            }
            labels = {
                token_ranges[span]: gold[span]
                for span in token_ranges.keys() & gold.keys()
            }
            examples.append(Example(segments, labels))
    crf = train_crf(examples, len(ENTITY_KINDS) + 1, PENALTY, ITERATIONS)
    return PIIModel(crf.features, crf.weights, crf.transitions, cues)
