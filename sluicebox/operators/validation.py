"""Validate rows against a rule set and split them into valid and rejected, without shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.rules import RuleSet

FAILED_RULES_COLUMN = "dq_failed_rules"
IS_VALID_COLUMN = "is_valid"


def flag_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep every row and add ``pass__<rule>`` flags, ``dq_failed_rules`` and ``is_valid``.

    A flag is null when its condition is null; ``dq_failed_rules`` and ``is_valid`` are never null.
    Pass ``rules.on_flags`` to other operators to reuse the flags.
    """
    flagged = df.withColumns({rule.flag_name: rule.condition for rule in rules})
    return flagged.withColumns(
        {
            FAILED_RULES_COLUMN: rules.on_flags.reasons,
            IS_VALID_COLUMN: rules.on_flags.is_valid,
        }
    )


def valid_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return rows with no rule failures, including duplicates."""
    return df.filter(rules.is_valid)


def rejected_rows(
    df: DataFrame, rules: RuleSet, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return rows that fail any rule, including duplicates, with reasons in ``dq_failed_rules``."""
    return (
        df.filter(rules.any_fails)
        .withColumn(FAILED_RULES_COLUMN, rules.reasons)
        .select(*columns)
    )


def with_reasons_as_text(df: DataFrame, column: str = FAILED_RULES_COLUMN) -> DataFrame:
    """Convert the reasons to a comma-separated string, for reports and formats without arrays."""
    return df.withColumn(column, F.array_join(column, ","))
