"""Anomaly scoring based on how rare a row's values are within their context.

This is a histogram-based outlier score (Goldstein and Dengel 2012) with conditional histograms:
for example, an amount is only compared with amounts from trips of the same length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint, sum_of
from sluicebox.operators.combine import as_lookup


@dataclass(frozen=True)
class RarityFeature:
    """A discrete feature whose value frequencies are conditioned on the ``context`` columns.

    Set ``stepped`` for ordinal integer columns, such as size buckets.
    """

    name: str
    value: str
    context: Sequence[str] = ()
    stepped: bool = False

    @property
    def context_key(self) -> Column:
        """Hash of the feature name and context columns."""
        return fingerprint(F.xxhash64(F.lit(self.name)), *self.context)

    @property
    def bin_key(self) -> Column:
        """Hash of the feature name, context columns and value column."""
        return fingerprint(F.xxhash64(F.lit(self.name)), *self.context, self.value)


def fit_rarity_model(df: DataFrame, features: Sequence[RarityFeature]) -> DataFrame:
    """Compute each ``bin``'s ``surprise`` as ln(mode count / bin count) within its context.

    The mode scores 0, as does every value in a context too sparse to have a distinct mode. For
    ordinal features, the score is multiplied by the number of bins between the value and the mode
    (at least 1), since the tail of the normal range is as rare as a gross error but far less suspect.
    """
    bin_structs = (
        F.struct(
            feature.context_key.alias("context"),
            feature.bin_key.alias("bin"),
            (F.col(feature.value) if feature.stepped else F.lit(None))
            .cast("long")
            .alias("step"),
        )
        for feature in features
    )
    bins_df = (
        df.select(F.inline(F.array(*bin_structs)))
        .groupBy("context", "bin", "step")
        .count()
    )
    modes_df = bins_df.groupBy("context").agg(
        F.max(F.struct("count", "step")).alias("usual")
    )
    surprise_sql = (
        "ln(usual.count / count) * greatest(abs(step - usual.step) - 1, 1) AS surprise"
    )
    return bins_df.join(modes_df, "context").selectExpr("bin", surprise_sql)


def with_anomaly_score(
    df: DataFrame, features: Sequence[RarityFeature], model_df: DataFrame
) -> DataFrame:
    """Add ``anomaly_score`` (total surprise) and ``main_reason`` (the highest-scoring feature)."""
    surprises_df = as_lookup(model_df.filter("surprise > 0"))
    score_cols = {
        feature.name: f"_surprise_{index}" for index, feature in enumerate(features)
    }
    scored_df = df
    for feature in features:
        lookup_df = surprises_df.toDF("_bin", score_cols[feature.name])
        scored_df = scored_df.join(
            lookup_df, feature.bin_key == F.col("_bin"), "left"
        ).drop("_bin")
    scored_df = scored_df.withColumn(
        "_greatest", F.greatest(*score_cols.values(), F.lit(0.0))
    )
    reasons = (
        F.when(F.col(column) == F.col("_greatest"), name)
        for name, column in score_cols.items()
    )
    score = sum_of(F.coalesce(column, F.lit(0.0)) for column in score_cols.values())
    return scored_df.select(
        *df.columns,
        score.alias("anomaly_score"),
        F.coalesce(*reasons).alias("main_reason"),
    )
