"""Attribute rejected rows to data quality rules and report the impact on a measure's mean.

These reports assume that ``keys`` identify a record, ``measure`` is one of the keys, and the rules
only reference key columns. Duplicates can then be counted once up front, and every scenario is
computed from that single shuffle instead of cleaning the table once per rule.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import to_bitmask, quote_sql_string
from sluicebox.functions.numbers import finite_or_null, percent_of
from sluicebox.operators.dedup import COPIES, count_rows_per_key
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.scorecards import build_rule_catalog
from sluicebox.operators.validation import FAILED_RULES_COLUMN, rejected_rows
from sluicebox.sources.datasets import from_rows

CHECKS_PER_WORD = 63
OUTCOMES_TYPE = "array<struct<name: string, rejected_rows: bigint, trusted_records: bigint, mean: double>>"


def count_reason_combinations(
    df: DataFrame, rules: RuleSet, source_col: str
) -> DataFrame:
    """Count rejected rows and distinct sources for each combination of failed rules."""
    per_source_df = count_rows_per_key(
        rejected_rows(df, rules), [FAILED_RULES_COLUMN, source_col]
    )
    combinations_df = per_source_df.groupBy(FAILED_RULES_COLUMN).agg(
        F.size(FAILED_RULES_COLUMN).alias("rule_count"),
        F.sum(COPIES).alias("row_count"),
        F.count("*").alias("file_count"),
    )
    rejected_count = per_source_df.agg(F.sum(COPIES)).scalar()
    return combinations_df.withColumn(
        "share_pct", percent_of("row_count", rejected_count)
    )


def build_cleaning_waterfall(
    df: DataFrame, rules: RuleSet, keys: Sequence[str], measure: str
) -> DataFrame:
    """Report rows removed, rows remaining and their mean per step: raw, each rule, deduplicate."""
    step_names = ["raw", *rules.names, "deduplicate"]
    last_step = len(step_names) - 1
    # A row enters every step up to and including its first failure. Valid rows enter all steps.
    exploded_df = _aggregate_by_first_failure(df, rules, keys, measure).selectExpr(
        f"explode(sequence(0, coalesce(failure, {last_step}))) AS step_number",
        f"""CASE WHEN step_number = {last_step} THEN once
                 WHEN step_number IS DISTINCT FROM failure THEN with_copies END AS remaining""",
        "with_copies.count AS entering",
    )
    metrics_df = exploded_df.groupBy("step_number").agg(
        F.expr("sum(entering - coalesce(remaining.count, 0)) AS rows_removed"),
        F.expr("sum(remaining.count) AS rows_left"),
        F.expr(
            "try_divide(sum(remaining.total), sum(remaining.measured)) AS mean_left"
        ),
    )
    steps_df = from_rows(
        df.sparkSession, enumerate(step_names), "step_number int, step_name string"
    )
    return steps_df.join(metrics_df, "step_number", "left").fillna(
        0, ["rows_removed", "rows_left"]
    )


def compute_rule_removal_impact(
    df: DataFrame, rules: RuleSet, keys: Sequence[str], measure: str
) -> DataFrame:
    """For each rule, report the rows only it rejects and the record count and mean without it."""
    totals_df = _aggregate_by_first_failure(
        df.filter(rules.failure_count <= 1), rules, keys, measure
    )
    # Valid records always count; a record with one failure only counts when that rule is disabled.
    positions_sql = (
        f"explode(if(failure IS NULL, sequence(1, {len(rules)}), array(failure)))"
    )
    metrics_df = (
        totals_df.withColumn("position", F.expr(positions_sql))
        .groupBy("position")
        .agg(
            F.expr("sum(if(failure IS NULL, 0, with_copies.count)) AS sole_failures"),
            F.expr("sum(once.count) AS records_if_waived"),
            F.expr("try_divide(sum(once.total), sum(once.measured)) AS mean_if_waived"),
        )
    )
    impact_df = build_rule_catalog(df.sparkSession, rules).join(
        metrics_df, "position", "left"
    )
    return impact_df.drop("position", "dimension").fillna(
        0, ["sole_failures", "records_if_waived"]
    )


def compare_rule_sets(
    df: DataFrame, rule_sets: Mapping[str, RuleSet], keys: Sequence[str], measure: str
) -> DataFrame:
    """Report the rejected rows, distinct valid records and their mean for each named rule set.

    Conditions with the same string representation are evaluated once. Records are aggregated by
    their bitmask of failed conditions, and each rule set is evaluated on that small aggregate.
    """
    checks = {
        str(rule.condition): rule.fails
        for rules in rule_sets.values()
        for rule in rules
    }
    batches = {
        f"failed_{n}": batch for n, batch in enumerate(batched(checks, CHECKS_PER_WORD))
    }
    failure_masks = [
        to_bitmask(checks[text] for text in batch).alias(name)
        for name, batch in batches.items()
    ]

    def build_outcome(name: str, rules: RuleSet) -> Column:
        conditions = {str(rule.condition) for rule in rules}
        masks = {
            col: sum(1 << bit for bit, c in enumerate(batches[col]) if c in conditions)
            for col in batches
        }
        is_valid = (
            " AND ".join(f"({col} & {mask}) = 0" for col, mask in masks.items())
            or "true"
        )
        return F.expr(f"""struct({quote_sql_string(name)},
                       coalesce(sum(if({is_valid}, 0, with_copies.count)), 0),
                       coalesce(sum(if({is_valid}, once.count, 0)), 0),
                       try_divide(sum(if({is_valid}, once.total, 0)),
                                  sum(if({is_valid}, once.measured, 0))))""")

    outcomes = F.array(
        *(build_outcome(name, rules) for name, rules in rule_sets.items())
    )
    totals_df = _aggregate_counts_and_sums(df, keys, F.col(measure), failure_masks)
    return totals_df.agg(outcomes.cast(OUTCOMES_TYPE).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _aggregate_by_first_failure(
    df: DataFrame, rules: RuleSet, keys: Sequence[str], measure: str
) -> DataFrame:
    return _aggregate_counts_and_sums(
        df, keys, finite_or_null(measure), [rules.first_failure.alias("failure")]
    )


def _aggregate_counts_and_sums(
    df: DataFrame, keys: Sequence[str], value: Column, group_cols: Sequence[Column]
) -> DataFrame:
    """Count records and sum ``value`` per group, both before and after deduplication."""
    records_df = count_rows_per_key(df, keys).withColumn("_value", value)
    raw_sql = f"""struct(sum({COPIES}) AS count, sum({COPIES} * _value) AS total,
                             sum(if(_value IS NULL, 0, {COPIES})) AS measured) AS with_copies"""
    deduped_sql = "struct(count(*) AS count, sum(_value) AS total, count(_value) AS measured) AS once"
    return records_df.groupBy(*group_cols).agg(F.expr(raw_sql), F.expr(deduped_sql))
