"""Random sampling for quick data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.scorecards import scorecard
from sluicebox.operators.validation import FAILED_RULES_COLUMN, rejected_rows


def estimate_scorecard(
    df: DataFrame, rules: RuleSet, one_in: int, seed: int
) -> DataFrame:
    """Estimate failures per rule from a Bernoulli sample with fraction ``1 / one_in``."""
    return scorecard(df.sample(1 / one_in, seed), rules).select(
        "rule_name",
        "dimension",
        F.col("total_records").alias("sample_rows"),
        F.col("failed_records").alias("sample_failures"),
        (F.col("failed_records") * one_in).alias("estimated_failures"),
    )


def sample_per_rule(
    df: DataFrame, rules: RuleSet, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct failing records per rule.

    Records are ranked by a seeded hash, so task retries are deterministic. Spark keeps only the
    top ``sample_size`` rows per rule in each task before the shuffle, so a frequently failing
    rule does not cause skew.
    """
    rejected = rejected_rows(df, rules, [*keys, FAILED_RULES_COLUMN]).distinct()
    # The arrays are never empty. A plain explode would evaluate each twice more to check that.
    failures = rejected.select(
        F.explode_outer(FAILED_RULES_COLUMN).alias("rule_name"), *keys
    )
    sample_window = Window.partitionBy("rule_name").orderBy(
        fingerprint(F.lit(seed), "rule_name", *keys), *keys
    )
    ranked = failures.withColumn("sample_number", F.row_number().over(sample_window))
    population_counts = failures.groupBy("rule_name").agg(
        F.count("*").alias("population")
    )
    return (
        ranked.filter(F.col("sample_number") <= sample_size)
        .join(population_counts, "rule_name")
        .select("rule_name", "sample_number", "population", *keys)
    )
