"""Rule failure metrics. Each report scans its input once, regardless of the number of rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.columns import to_bitmask
from sluicebox.functions.numbers import percent_of
from sluicebox.operators.rules import UNIQUENESS, RuleSet
from sluicebox.operators.validation import FAILED_RULES_COLUMN
from sluicebox.sources.datasets import from_rows

SCORECARD_ENTRIES_TYPE = (
    "array<struct<rule_name: string, dimension: string, failed_records: bigint>>"
)


def count_failures(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one wide row with failures per rule and the count and percentage of invalid rows."""
    counts = df.agg(
        *(F.count_if(rule.fails).alias(rule.name) for rule in rules),
        F.count_if(rules.any_fails).alias("any_failure"),
        F.count("*").alias("total_records"),
    )
    return counts.withColumn(
        "any_failure_pct", percent_of("any_failure", "total_records", 2)
    )


def count_failures_by_group(
    df: DataFrame, rules: RuleSet, by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``failures`` array of per-rule counts and ``total_records`` for each group."""
    failures = F.array(*(F.count_if(rule.fails) for rule in rules))
    return df.groupBy(*by).agg(
        failures.alias("failures"), F.count("*").alias("total_records")
    )


def scorecard(
    df: DataFrame, rules: RuleSet, by: Sequence[str] = (), digits: int | None = None
) -> DataFrame:
    """Return the failure count, total row count and failure percentage per group and rule.

    Rules with no failures are included, and a row counts toward every rule it fails.
    """
    labels = [(rule.name, rule.dimension) for rule in rules]
    return _explode_rule_failures(
        count_failures_by_group(df, rules, by), labels, by, digits
    )


def build_scorecard_from_quarantine(
    quarantine: DataFrame, rules: RuleSet, source: DataFrame
) -> DataFrame:
    """Build the scorecard for ``source`` from quarantine reasons, without re-evaluating rules."""
    reason_rules = RuleSet(
        (r.name, r.dimension, ~F.array_contains(FAILED_RULES_COLUMN, r.name))
        for r in rules
    )
    total_records = source.agg(F.count("*")).scalar()
    counts = count_failures_by_group(quarantine, reason_rules).withColumn(
        "total_records", total_records
    )
    return _explode_rule_failures(
        counts, [(rule.name, rule.dimension) for rule in rules]
    )


def sort_by_failure_rate(scorecard_df: DataFrame) -> DataFrame:
    """Sort a scorecard by descending failure rate."""
    return scorecard_df.orderBy(F.desc("failed_pct"), "rule_name")


def score_dimensions(df: DataFrame, rules: RuleSet, keys: Sequence[str]) -> DataFrame:
    """Count failing rows per dimension. Uniqueness counts valid rows beyond the first per key."""
    dimensions = rules.by_dimension
    failure_mask = to_bitmask(rule.fails for rule in dimensions)
    key_counts = df.groupBy(*keys, failure_mask.alias("_failed")).agg(
        F.count("*").alias("_rows")
    )
    failure_counts = [
        _sum_or_zero(f"getbit(_failed, {bit}) * _rows")
        for bit in range(len(dimensions))
    ]
    duplicate_count = _sum_or_zero("if(_failed = 0, _rows - 1, 0)")
    counts = key_counts.agg(
        F.array(*failure_counts, duplicate_count).alias("failures"),
        _sum_or_zero("_rows").alias("total_records"),
    )
    labels = [(name, name) for name in (*dimensions.names, UNIQUENESS)]
    return _explode_rule_failures(counts, labels).drop("rule_name")


def build_rule_catalog(spark: SparkSession, rules: RuleSet) -> DataFrame:
    """Return the rules as a table of ``position`` (1-based), ``rule_name`` and ``dimension``."""
    rows = [
        (position, rule.name, rule.dimension) for position, rule in enumerate(rules, 1)
    ]
    return from_rows(spark, rows, "position int, rule_name string, dimension string")


def summarize_coverage(catalog: DataFrame) -> DataFrame:
    """Count the rules in a catalog and list the dimensions they cover."""
    dimensions = F.collect_set("dimension")
    return catalog.agg(
        F.count("*").alias("rule_count"),
        F.size(dimensions).cast("long").alias("dimension_count"),
        F.array_join(F.sort_array(dimensions), ",").alias("dimensions"),
    )


def _sum_or_zero(sql_expr: str) -> Column:
    return F.expr(f"coalesce(sum({sql_expr}), 0)")


def _explode_rule_failures(
    counts: DataFrame,
    labels: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    digits: int | None = None,
) -> DataFrame:
    entries = (
        F.struct(F.lit(name), F.lit(dimension), F.get("failures", index))
        for index, (name, dimension) in enumerate(labels)
    )
    exploded = counts.select(
        *by, F.inline(F.array(*entries).cast(SCORECARD_ENTRIES_TYPE)), "total_records"
    )
    return exploded.withColumn(
        "failed_pct", percent_of("failed_records", "total_records", digits)
    )
