"""Data quality rules defined in a configuration table instead of in code."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from sluicebox.functions.columns import quoted
from sluicebox.operators.rules import Rule, RuleSet
from sluicebox.operators.scorecards import scorecard
from sluicebox.sources.datasets import collect_config_rows

CHECK_KINDS = ("not_null", "greater_than", "at_most", "in_range", "one_of")


@dataclass(frozen=True)
class RuleSpec:
    """A check on one numeric column. A limit or value list set to ``None`` is not enforced."""

    rule_name: str
    dimension: str
    check_kind: str
    target_column: str
    low_limit: float | None = None
    high_limit: float | None = None
    allowed_values: Sequence[float | None] | None = None
    on_fail: str = "warn"

    def usable_on(self, schema: StructType) -> bool:
        """Return whether the spec names a supported check and a numeric column, by exact match."""
        numeric_columns = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        return self.check_kind in CHECK_KINDS and self.target_column in numeric_columns

    def to_rule(self) -> Rule:
        """Convert a usable spec to a ``Rule``."""
        return Rule(self.rule_name, self.dimension, self._condition())

    def _condition(self) -> Column:
        column = F.col(quoted(self.target_column))
        low = self.low_limit
        high = self.high_limit
        match self.check_kind:
            case "not_null":
                return column.isNotNull()
            case "greater_than" if low is not None:
                return column > low
            case "in_range" if low is not None:
                return column >= low if high is None else column.between(low, high)
            case "in_range" | "at_most" if high is not None:
                return column <= high
            case "one_of" if self.allowed_values is not None:
                non_null_values = [
                    value for value in self.allowed_values if value is not None
                ]
                return column.isNull() | column.isin(non_null_values)
        return F.lit(True)


def read_specs(config_df: DataFrame) -> list[RuleSpec]:
    """Collect specs from a table with the ``RuleSpec`` columns, sorted by rule name."""
    rows = collect_config_rows(
        config_df.select(*(field.name for field in fields(RuleSpec)))
    )
    return sorted((RuleSpec(**row) for row in rows), key=lambda spec: spec.rule_name)


def build_applicable_rules(specs: Sequence[RuleSpec], schema: StructType) -> RuleSet:
    """Build a rule set from the specs that can be applied to ``schema``."""
    return RuleSet(spec.to_rule() for spec in specs if spec.usable_on(schema))


def score_specs(df: DataFrame, specs: Sequence[RuleSpec]) -> DataFrame:
    """Build a scorecard with one row per spec. Unusable specs get null failure metrics."""
    usable_rules = build_applicable_rules(specs, df.schema)
    unusable_specs = [
        spec for spec in specs if spec.rule_name not in usable_rules.names
    ]
    scorecard_df = scorecard(
        df,
        usable_rules
        + [(spec.rule_name, spec.dimension, "true") for spec in unusable_specs],
    )
    return scorecard_df.withColumn(
        "usable", F.col("rule_name").isin(*usable_rules.names)
    ).selectExpr(
        "rule_name",
        "dimension",
        "usable",
        "if(usable, failed_records, NULL) AS failed_records",
        "total_records",
        "if(usable, failed_pct, NULL) AS failed_pct",
    )
