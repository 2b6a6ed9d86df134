"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, and its
result is materialized. All but the last preserve the input columns, including any extra ones.
The first stage drops documents with null text or no letters, and the third deduplicates repeated
rows. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm.frames import limit_arrow_batch_size
from sluicebox.llm.jaccard.join import drop_near_duplicates
from sluicebox.llm.jobs import END_OF_DOCUMENT_ID, PLACEMENT_COLUMNS, WORD_TOKENIZER
from sluicebox.llm.language.fusion import keep_languages
from sluicebox.llm.language.text_model import fit_text_model
from sluicebox.llm.packing.islands import pack
from sluicebox.llm.packing.pieces import split_into_pieces
from sluicebox.llm.pii.detection import redact
from sluicebox.llm.quality.outliers import drop_low_quality
from sluicebox.llm.tokens.vocabulary import load_vocabulary
from sluicebox.sources.datasets import read_table
from sluicebox.sources.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a corpus language, and correct ``lang``."""
    return keep_languages(docs, fit_text_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars``."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return their placement and token ``ids``."""
    chunks_df = split_into_pieces(
        docs, load_vocabulary(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    # Upstream joins have already grown the executor heaps, so limit batches to keep each trie small.
    with limit_arrow_batch_size(spark):
        packed_df = pack(chunks_df)
    return packed_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *PLACEMENT_COLUMNS, "ids"
    )


STAGES = [
    ("language", filter_by_language),
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
