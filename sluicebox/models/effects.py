"""An additive model over categorical features: a base mean plus regularized corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import sum_of
from sluicebox.operators.combine import as_lookup, join_null_safe, union_by_name
from sluicebox.sources.scratch import materialize

OVERALL_TERM = "(overall)"
PRIOR_ROWS = 20
NOISE_THRESHOLD_STDDEVS = 3


def fit_effects(
    df: DataFrame,
    base_col: str,
    correction_cols: Sequence[str],
    target: Column,
    occasions: Sequence[Column] = (),
) -> DataFrame:
    """Fit one ``effect`` per ``term`` (column) and ``level`` (value as a string, including null).

    Each level of ``base_col`` gets its unregularized mean. Corrections are fitted sequentially to
    the mean residual and shrunk towards zero: effects within three standard errors are zeroed,
    and a prior of twenty zero-effect rows is added. A column with no signal therefore leaves the
    model unchanged.

    The input is scanned once and aggregated into one cell per combination of levels and
    ``occasions``. Standard errors are clustered by cell, so duplicate records do not inflate
    significance.
    """
    aggregates = F.count(target).alias("rows"), F.sum(target.cast("double")).alias(
        "residual"
    )
    cells_df = materialize(
        df.groupBy(base_col, *correction_cols, *occasions)
        .agg(*aggregates)
        .filter("rows > 0")
    )
    row_count = F.sum("rows")
    residual = F.sum("residual")
    noise_ratio = F.try_divide(
        NOISE_THRESHOLD_STDDEVS**2 * F.sum(F.col("residual") ** 2), residual**2
    )
    shrunk_effect = (
        residual / (row_count + PRIOR_ROWS) * F.greatest(1 - noise_ratio, F.lit(0))
    )

    term_dfs = [
        cells_df.groupBy(F.lit(OVERALL_TERM).alias("term")).agg(
            (residual / row_count).alias("effect")
        )
    ]
    for term, effect in {
        base_col: residual / row_count,
        **dict.fromkeys(correction_cols, shrunk_effect),
    }.items():
        effects_df = as_lookup(cells_df.groupBy(term).agg(effect.alias("effect")))
        joined_df = join_null_safe(cells_df, effects_df, [term])
        cells_df = joined_df.withColumn(
            "residual", F.expr("residual - rows * effect")
        ).drop("effect")
        level = F.col(term).cast("string").alias("level")
        term_dfs.append(effects_df.select(F.lit(term).alias("term"), level, "effect"))
    is_needed = F.col("term").isin(OVERALL_TERM, base_col) | (F.col("effect") != 0)
    return (
        union_by_name(term_dfs, fill_missing=True)
        .filter(is_needed)
        .select("term", "level", "effect")
    )


def with_estimate(
    df: DataFrame,
    model_df: DataFrame,
    base_col: str,
    correction_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the prediction of a stored ``fit_effects`` model, or null if it had no training rows.

    Unseen levels of ``base_col`` fall back to the overall mean; other unseen levels contribute 0.
    """
    scored_df = df
    for term in (base_col, *correction_cols):
        levels_df = model_df.filter(F.col("term") == term).select(
            F.col("level").alias(f"_level_{term}"),
            F.col("effect").alias(f"_effect_{term}"),
        )
        scored_df = scored_df.join(
            levels_df, F.expr(f"string({term}) <=> _level_{term}"), "left"
        )
    overall_mean = (
        model_df.filter(F.col("term") == OVERALL_TERM).select("effect").scalar()
    )
    correction = sum_of(
        F.coalesce(f"_effect_{term}", F.lit(0.0)) for term in correction_cols
    )
    estimate = F.coalesce(f"_effect_{base_col}", overall_mean) + correction
    return scored_df.select(*df.columns, estimate.alias(output_col))
