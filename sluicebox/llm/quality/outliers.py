"""Detect outlier documents by robust Mahalanobis distance within each language and source.

Texts are read once and never shuffled. Models are fitted on a materialized table of a few features
per document, without sampling. Partial aggregation before the shuffle keeps a very large source
from becoming a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint
from sluicebox.llm.frames import (
    DOC_ID,
    alias_columns,
    alias_passthrough,
    passthrough_aliases,
    column,
    restore_passthrough,
    row_key,
    text_or_empty,
    anti_join_on_row_key,
)
from sluicebox.llm.quality.mcd import (
    SUPPORT_FRACTION,
    RobustGaussians,
    chi_square_quantile,
)
from sluicebox.llm.quality.statistics import STATISTIC_COLUMNS, text_statistics
from sluicebox.operators.combine import as_lookup
from sluicebox.sources.scratch import materialize

# Maps each variance-stabilized statistic to its resolution: a difference that is too small
# to indicate a change in quality.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.025,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.14,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.025,
}
# At this word count, a text's statistics have twice the variance of a long text's.
NOISY_WORDS = 20


@dataclass(frozen=True)
class QualityRules:
    """Fixed quality thresholds and settings for fitting and applying the outlier models.

    A group with fewer than ``min_group`` documents falls back to its parent group's model, dropping
    ``group_by`` columns from last to first. ``false_alarms`` is the false positive rate of the
    distance cutoff under a normal distribution.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    group_by: tuple[str, ...] = ("lang", "source")
    min_group: int = 50
    support: float = SUPPORT_FRACTION
    false_alarms: float = 1e-5


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute ``STATISTIC_COLUMNS``, ``base_failed``, ``kept`` and robust ``distance`` per row.

    ``base_failed`` flags documents with too few words (including null or empty texts) or too many
    repeated words. These are rejected, excluded from fitting and have a null distance. A null
    language or source forms its own group. A corpus smaller than ``min_group`` has no outliers.
    """
    group_keys = [
        fingerprint(F.lit(depth), *map(column, rules.group_by[:depth]))
        for depth in range(len(rules.group_by), -1, -1)
    ]
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    texts = docs.select(
        *alias_passthrough(keep),
        F.array(*group_keys).alias("groups"),
        text_or_empty(text).alias("text"),
    )
    stats = texts.select("*", text_statistics(F.col("text"))).drop("text")
    stats = materialize(stats).withColumn("base_failed", base_failed)
    is_eligible = F.expr("NOT base_failed AND n_words > 0")
    points = stats.withColumns(
        {
            f"x{axis}": F.when(is_eligible, F.expr(feature) / resolution)
            for axis, (feature, resolution) in enumerate(FEATURES.items())
        }
    )

    group_mapping = as_lookup(
        _resolve_fallback_groups(points.filter(is_eligible), rules.min_group)
    )
    memberships = points.filter(is_eligible).withColumn("group", F.explode("groups"))
    training_points = memberships.join(
        group_mapping.select("group"), "group", "left_semi"
    )
    estimator = RobustGaussians(len(FEATURES), rules.support)
    models = estimator.fit(materialize(training_points.drop(*stats.columns)))

    squared_distance = F.expr(
        f"({estimator.squared_distance}) * n_words / (n_words + {NOISY_WORDS})"
    )
    cutoff = chi_square_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
    scored = (
        points.withColumn("own_group", F.col("groups")[0])
        .join(group_mapping, "own_group", "left")
        .join(models, "group", "left")
        .withColumn("distance", F.sqrt(F.abs(squared_distance)))
        .withColumn(
            "kept", F.expr(f"NOT base_failed AND coalesce(distance, 0) <= {cutoff}")
        )
    )
    return restore_passthrough(
        scored, keep, [*STATISTIC_COLUMNS, "base_failed", "kept", "distance"]
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    input_columns = [text, *rules.group_by]
    key = row_key(id_column, *input_columns)
    aliases = passthrough_aliases(input_columns)
    aliased_rules = replace(rules, group_by=tuple(aliases[1:]))
    aliased_docs = docs.select(*alias_passthrough(input_columns), *alias_columns(key))
    scored = evaluate_quality(aliased_docs, aliased_rules, aliases[0], [*key])
    return anti_join_on_row_key(docs, key, scored.filter("NOT kept"))


def _resolve_fallback_groups(points: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``own_group`` to the most specific ``group`` in ``groups`` that is large enough."""
    counts = points.groupBy("groups").count()
    memberships = counts.selectExpr(
        "groups[0] AS own_group", "posexplode(groups) AS (width, group)", "count"
    )
    group_sizes = memberships.groupBy("group").agg(F.sum("count").alias("size"))
    candidates = memberships.join(
        group_sizes.filter(F.col("size") >= min_group_size), "group"
    )
    return candidates.groupBy("own_group").agg(
        F.min_by("group", "width").alias("group")
    )
