"""Load-level data quality gates and row routing.

Gate results are aggregated per load and joined back instead of computed in a window. This avoids
skew: a load that holds a third of the table is still processed by many tasks.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import any_of
from sluicebox.functions.numbers import exact_product
from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.operators.rule_specs import RuleSpec, build_applicable_rules
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.validation import FAILED_RULES_COLUMN


def evaluate_loads(
    df: DataFrame, rules: RuleSet, load_keys: Sequence[str], max_invalid_ratio: Fraction
) -> DataFrame:
    """Count total and invalid rows per load, accepting loads within ``max_invalid_ratio``."""
    loads = df.groupBy(*load_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(rules.any_fails).alias("invalid_rows"),
    )
    scaled_invalid = exact_product("invalid_rows", max_invalid_ratio.denominator)
    scaled_limit = exact_product("row_count", max_invalid_ratio.numerator)
    return loads.withColumn("accepted", scaled_invalid <= scaled_limit).withColumn(
        "released_rows", F.expr("if(accepted, row_count - invalid_rows, 0)")
    )


def route_by_load(
    df: DataFrame, rules: RuleSet, load_keys: Sequence[str], load_results: DataFrame
) -> DataFrame:
    """Add each row's failure reasons and ``destination`` using the ``evaluate_loads`` results.

    All rows of a rejected load are ``held``. In accepted loads, invalid rows go to ``quarantine``
    and valid rows are ``released``.
    """
    flagged = _flag_loads(df, load_results.filter("NOT accepted"), load_keys)
    destination = F.when(F.col("_marked"), "held").when(rules.any_fails, "quarantine")
    new_cols = {
        FAILED_RULES_COLUMN: rules.reasons,
        "destination": destination.otherwise("released"),
    }
    return flagged.withColumns(new_cols).drop("_marked")


def enforce_specs(
    df: DataFrame, specs: Sequence[RuleSpec], load_keys: Sequence[str]
) -> DataFrame:
    """Add each row's ``failed_specs`` and an ``outcome`` based on their severity.

    Violating a ``fail`` spec marks the entire load ``blocked``; violating a ``drop`` spec marks the
    row ``dropped``. Other rows are ``kept`` with their warnings. Inapplicable specs are ignored.
    """
    rules = build_applicable_rules(specs, df.schema)
    severity = {spec.rule_name: spec.on_fail for spec in specs}
    should_block, should_drop = (
        any_of(rule.fails for rule in rules if severity[rule.name] == level)
        for level in ("fail", "drop")
    )
    flagged = _flag_loads(df, df.filter(should_block), load_keys)
    outcome = (
        F.when(F.col("_marked"), "blocked")
        .when(should_drop, "dropped")
        .otherwise("kept")
    )
    return flagged.withColumns(
        {"outcome": outcome, "failed_specs": rules.reasons}
    ).drop("_marked")


def _flag_loads(
    df: DataFrame, failures: DataFrame, load_keys: Sequence[str]
) -> DataFrame:
    loads = failures.select(*load_keys).distinct().withColumn("_marked", F.lit(True))
    return join_null_safe(df, as_lookup(loads), load_keys, "left")
