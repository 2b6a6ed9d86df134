"""Cluster, pair and deduplicate documents by the similarity of their shingle sets.

Two documents are linked if the Jaccard similarity of their sets is at least the threshold. The
join is exact: filters prune only by bounds, and nothing is sampled or capped. A document without
words has an empty set and is never linked, not even to another empty document.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.frames import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    alias_columns,
    join_on_row_key,
    restore_passthrough,
    row_key,
    materialize_with_metrics,
    text_or_empty,
    anti_join_on_row_key,
)
from sluicebox.llm.jaccard.sets import ROW_KEY, profile_rows, find_shared_tokens
from sluicebox.llm.jaccard.tiles import TILE_TOKENS, Tiling, tile_sets
from sluicebox.llm.shingles import SHINGLE_WORDS
from sluicebox.operators.combine import as_lookup
from sluicebox.session import session_settings
from sluicebox.sources.scratch import materialize

JOIN_SETTINGS = {
    ARROW_BATCH_BYTES_KEY: str(BATCH_BYTES),
    # A passage shared by a third of the documents creates hot keys that skew the token joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each step is materialized, so its shuffle files can be deleted once it completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. ``tile_tokens`` sets task size and does not affect the result."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    tile_tokens: int = TILE_TOKENS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )


def find_similarity_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``component_size``.

    A component is a connected group of linked rows, identified by its smallest id. Rows with
    duplicate or null ids are treated like any other; a component of only null ids has a null id.
    """
    with _join_settings(docs):
        members = _assign_components(
            *_prepare_join_inputs(docs, config, text_column, id_column)
        )
    return members.select(*_component_columns(id_column))


def find_components_with_link_counts(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the columns of ``find_similarity_components`` plus ``n_links`` from ``count_links``.

    This is as expensive as ``count_links``.
    """
    with _join_settings(docs):
        join_inputs = _prepare_join_inputs(docs, config, text_column, id_column)
        members = _assign_components(*join_inputs).join(
            _count_links_per_set(*join_inputs), "digest", "left"
        )
    n_links = F.coalesce("n_links", F.lit(0)).alias("n_links")
    return members.select(*_component_columns(id_column), n_links)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the full row with the smallest id in each component, breaking ties arbitrarily."""
    join_key = row_key(id_column, text_column)
    with _join_settings(docs):
        join_inputs = _prepare_join_inputs(docs, config, text_column, id_column)
        members = _assign_components(*join_inputs).filter("component_size > 1")
        has_min_id = F.col("id").eqNullSafe(F.col("component_id"))
        min_id_rows = members.filter(has_min_id)
        tied_components = (
            min_id_rows.groupBy("component")
            .count()
            .filter("count > 1")
            .select("component")
        )
        tied_keys = (
            min_id_rows.join(tied_components, "component")
            .select("component", *ROW_KEY)
            .distinct()
        )
        tied_keys, metrics = materialize_with_metrics(tied_keys, rows=F.count("*"))
        excluded_keys = (
            members.filter(~has_min_id)
            .select(*ROW_KEY)
            .union(tied_keys.select(*ROW_KEY))
        )
        deduplicated_df = anti_join_on_row_key(docs, join_key, excluded_keys)
        if not metrics["rows"]:
            return deduplicated_df
        tied_rows = join_on_row_key(docs, join_key, tied_keys, "inner", docs.columns)
    return deduplicated_df.union(
        restore_passthrough(tied_rows.dropDuplicates(["component"]), docs.columns, [])
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return all linked pairs of distinct sets as ``left_id``, ``right_id`` and ``jaccard``.

    Each set is identified by the smallest id among its rows. The number of pairs is quadratic in
    the size of a near-duplicate group, so prefer ``find_similarity_components`` unless you need the
    pairs themselves.
    """
    with _join_settings(docs):
        _, candidates, tiling = _prepare_join_inputs(
            docs, config, text_column, id_column
        )
        id_lookup = as_lookup(candidates.select("node", "id"))
    source_ids = id_lookup.toDF("source", "one")
    target_ids = id_lookup.toDF("target", "other")
    pairs = tiling.pairs().join(source_ids, "source").join(target_ids, "target")
    sorted_ids = F.sort_array(F.array("one", "other"))
    jaccard = F.col("n_common") / F.col("n_union")
    return pairs.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        jaccard.alias("jaccard"),
    )


def count_links(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``set_id`` (as used by ``find_similar_pairs``) and ``n_links``.

    ``n_links`` is the number of other rows linked to it, including exact duplicates. Exact
    duplicates are counted without pairing, and near-duplicate pairs are compared but never
    materialized. A row without words has no links and uses its own id as ``set_id``.
    """
    with _join_settings(docs):
        profiles, candidates, tiling = _prepare_join_inputs(
            docs, config, text_column, id_column
        )
        link_counts = _count_links_per_set(profiles, candidates, tiling)
    return profiles.join(link_counts, "digest", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("set_id", "id").alias("set_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _join_settings(docs: DataFrame) -> AbstractContextManager:
    return session_settings(docs.sparkSession, JOIN_SETTINGS)


def _prepare_join_inputs(
    docs: DataFrame, config: SimilarityConfig, text_column: str, id_column: str
) -> tuple[DataFrame, DataFrame, Tiling]:
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    keyed_docs = docs.select(
        *alias_columns(row_key(id_column, text_column)),
        text_or_empty(text_column).alias("text"),
    )
    profiles = profile_rows(keyed_docs, threshold, config.shingle_words)
    candidates = profiles.filter("is_candidate")
    token_sets = find_shared_tokens(
        keyed_docs, candidates, threshold, config.shingle_words
    )
    return profiles, candidates, tile_sets(token_sets, threshold, config.tile_tokens)


def _component_columns(id_column: str) -> list[Column | str]:
    doc_columns = [F.col("id").alias(id_column), F.col("size").alias("n_shingles")]
    return [*doc_columns, "component_id", "component_size"]


def _count_links_per_set(
    profiles: DataFrame, candidates: DataFrame, tiling: Tiling
) -> DataFrame:
    """Return ``digest``, ``set_id`` and the per-row ``n_links`` for each set with linked rows."""
    by_digest = profiles.filter("size > 0").groupBy("digest")
    distinct_sets = materialize(
        by_digest.agg(F.min("id").alias("set_id"), F.count("*").alias("copies"))
    )
    nodes = as_lookup(candidates.select("node", "digest").join(distinct_sets, "digest"))
    near_duplicate_counts = tiling.linked_rows(nodes.select("node", "copies"))
    set_counts = distinct_sets.join(
        near_duplicate_counts.join(nodes.select("node", "digest"), "node"),
        "digest",
        "left",
    )
    link_counts = set_counts.selectExpr(
        "digest", "set_id", "copies - 1 + coalesce(near, 0) AS n_links"
    )
    return as_lookup(link_counts.filter("n_links > 0"))


def _assign_components(
    profiles: DataFrame, candidates: DataFrame, tiling: Tiling
) -> DataFrame:
    """Return each row's key, set digest and ``component`` (the digest of a representative set)."""
    digests = candidates.select("node", "digest")
    representatives = digests.toDF("label", "leader")
    linked_sets = (
        tiling.components().join(digests, "node").join(representatives, "label")
    )
    members = profiles.join(
        as_lookup(linked_sets.select("digest", "leader")), "digest", "left"
    ).select(
        *ROW_KEY, "size", "digest", F.coalesce("leader", "digest").alias("component")
    )
    component_stats = (
        members.filter("size > 0")
        .groupBy("component")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
    )
    return members.join(
        as_lookup(component_stats.filter("n_rows > 1")), "component", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("first_id", "id"),
            "component_size": F.coalesce("n_rows", F.lit(1)),
        }
    )
