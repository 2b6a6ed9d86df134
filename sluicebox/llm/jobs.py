"""Jobs that run each text operator on the ``documents`` or ``pages`` table of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm import fingerprints
from sluicebox.llm.extraction.main_text import extract_main_text
from sluicebox.llm.frames import text_or_empty
from sluicebox.llm.jaccard.join import find_components_with_link_counts
from sluicebox.llm.language.evidence import extract_declared_language
from sluicebox.llm.language.fusion import MIN_CONFIDENCE, identify_languages
from sluicebox.llm.language.text_model import UNDETERMINED, fit_text_model
from sluicebox.llm.packing.islands import pack
from sluicebox.llm.packing.pieces import split_into_pieces
from sluicebox.llm.pii.detection import find_personal_data
from sluicebox.llm.pii.patterns import PATTERN_KINDS
from sluicebox.llm.quality.outliers import evaluate_quality
from sluicebox.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from sluicebox.llm.tokens.counts import count_tokens
from sluicebox.llm.tokens.encoding import decode, encode
from sluicebox.llm.tokens.vocabulary import load_vocabulary
from sluicebox.sources.datasets import read_table
from sluicebox.sources.scratch import materialize, make_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern matches."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge document fingerprints by source and estimate each source's distinct shingle count."""
    docs = read_table(spark, data_dir, "documents")
    sketches = docs.select("source", fingerprints.sketch("text").alias("sketch"))
    return fingerprints.merge_sketches_by_key(sketches, ["source"]).select(
        "source",
        fingerprints.distinct_shingles("sketch").alias("distinct_shingles"),
        fingerprints.sketch_to_hex("sketch").alias("fingerprint"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 64,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to balanced shards and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    assigned = assign_shards(docs, build_lookup_table(make_shard_names(n_shards)))
    written = write_shards(assigned, output_dir or make_scratch_path(spark, "shards"))
    return written.select("doc_id", "slot", "shard")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity of at least 0.8 on five-word shingles.

    ``n_links`` is the number of other documents that each one matches directly.
    """
    return find_components_with_link_counts(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by fixed thresholds and its distance from its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning digests for auditing both results."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = encode(read_table(spark, data_dir, "documents"), vocabulary)
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encoded, vocabulary, keep=["doc_id", "token_ids"]).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Count each document's tokens and the characters that fit within the token limit."""
    docs = read_table(spark, data_dir, "documents")
    with_size = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty("text")).cast("long")
    )
    counts = count_tokens(
        with_size, load_vocabulary(tokenizer), [limit], keep=["doc_id", "n_bytes"]
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.col("fitting_chars")[0].alias("chars_within_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, its label and its source's language mix."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_text_model(docs))
    is_confident = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= MIN_CONFIDENCE
    )
    return predictions.withColumn("kept", is_confident)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its main text, markup, top-level domain and host."""
    pages = read_table(spark, data_dir, "pages")
    pages = pages.withColumn("declared", extract_declared_language(F.col("html")))
    keep_cols = ["page_id", "url", "declared"]
    articles = materialize(extract_main_text(pages, keep=keep_cols))
    model = fit_text_model(articles, label="declared")
    return identify_languages(
        articles, model, declared="declared", address="url", keep=keep_cols
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Plan 4,096-token training sequences, returning each document piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, load_vocabulary(tokenizer), END_OF_DOCUMENT_ID)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        *PLACEMENT_COLUMNS
    )
