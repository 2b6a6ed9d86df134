"""Repair proposals that would make rejected rows pass validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import any_of
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.validation import (
    FAILED_RULES_COLUMN,
    rejected_rows,
    valid_rows,
)


@dataclass(frozen=True)
class Repair:
    """Replacement column ``values`` for rows that match the ``applies`` condition."""

    name: str
    applies: Column
    values: Mapping[str, Column]


def propose_repairs(
    df: DataFrame, rules: RuleSet, repairs: Sequence[Repair]
) -> DataFrame:
    """Apply the first matching repair to each rejected row and return the rows that become valid.

    ``repair`` names the applied repair and ``dq_failed_rules`` holds the original failure reasons.
    Requires no shuffle.
    """
    repair_name = F.coalesce(
        *(F.when(repair.applies, repair.name) for repair in repairs)
    )
    updates: dict[str, Column] = {}
    for repair in repairs:
        for column, value in repair.values.items():
            fallback = updates.get(column, F.col(column))
            updates[column] = F.when(F.col("repair") == repair.name, value).otherwise(
                fallback
            )
    candidates = rejected_rows(
        df.filter(any_of(repair.applies for repair in repairs)), rules
    )
    # Emit the repaired row through a generator so Catalyst can't copy every repair into every rule.
    repaired = F.struct(*(value.alias(column) for column, value in updates.items()))
    unchanged_cols = [column for column in df.columns if column not in updates]
    proposals = candidates.withColumn("repair", repair_name).select(
        *unchanged_cols, "repair", FAILED_RULES_COLUMN, F.inline(F.array(repaired))
    )
    return valid_rows(proposals, rules).select(
        *df.columns, "repair", FAILED_RULES_COLUMN
    )
