"""Row-level data quality rules.

A rule's condition is true for passing rows. A row fails only when the condition is false. A null
condition is not a failure, so a missing value counts only against its completeness rule.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName, any_of, as_column, quoted, sum_of
from sluicebox.functions.times import HOUR_SECONDS, TimestampLike, within_period

COMPLETENESS = "completeness"
VALIDITY = "validity"
ACCURACY = "accuracy"
CONSISTENCY = "consistency"
TIMELINESS = "timeliness"
UNIQUENESS = "uniqueness"

FLAG_PREFIX = "pass__"


class Rule:
    """A named pass condition (a Boolean column or SQL expression) and its quality dimension."""

    def __init__(self, name: str, dimension: str, condition: Column | str) -> None:
        self.name = name
        self.dimension = dimension
        self.condition = F.expr(condition) if isinstance(condition, str) else condition

    def __repr__(self) -> str:
        return f"Rule({self.name!r}, {self.dimension!r}, {self.condition!r})"

    @property
    def flag_name(self) -> str:
        """The name of the flag column that stores this rule's result."""
        return FLAG_PREFIX + self.name

    @cached_property
    def fails(self) -> Column:
        """Whether the row fails; never null."""
        return self.condition.eqNullSafe(False)


RuleLike = Rule | tuple[str, str, Column | str]


class RuleSet:
    """An ordered collection of rules, with expressions to validate a row against all of them.

    Accepts ``Rule`` objects or ``(name, dimension, condition)`` tuples.
    """

    def __init__(self, rules: Iterable[RuleLike]) -> None:
        self._rules = tuple(
            rule if isinstance(rule, Rule) else Rule(*rule) for rule in rules
        )
        self.names = tuple(rule.name for rule in self._rules)
        duplicates = sorted(
            name for name, count in Counter(self.names).items() if count > 1
        )
        if duplicates:
            raise ValueError(f"rule names must be unique: {', '.join(duplicates)}")

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)

    def __add__(self, others: Iterable[RuleLike]) -> Self:
        others = list(others)
        return type(self)([*self, *others]) if others else self

    @cached_property
    def any_fails(self) -> Column:
        """Whether the row fails at least one rule; never null."""
        return any_of(rule.fails for rule in self)

    @cached_property
    def is_valid(self) -> Column:
        """Whether the row has no rule failures; never null."""
        return ~self.any_fails

    @cached_property
    def failure_count(self) -> Column:
        """The number of rules the row fails."""
        return sum_of(rule.fails.cast("int") for rule in self)

    @cached_property
    def first_failure(self) -> Column:
        """The 1-based position of the first failed rule; null for a valid row."""
        positions = (
            F.when(rule.fails, position) for position, rule in enumerate(self, 1)
        )
        return F.coalesce(*positions, F.lit(None).cast("int"))

    @cached_property
    def reasons(self) -> Column:
        """An array of the failed rule names, in rule order; empty for a valid row."""
        # Mark passing rules with a sentinel that matches no rule name. Removing nulls from an
        # array does not support codegen.
        sentinel = max(self.names) + " " if "" in self.names else ""
        entries = F.array(
            *(F.when(rule.fails, rule.name).otherwise(sentinel) for rule in self)
        )
        failed_names = F.array_remove(entries.cast("array<string>"), sentinel)
        return F.when(self.any_fails, failed_names).otherwise(F.array())

    @cached_property
    def on_flags(self) -> Self:
        """Equivalent rules that read precomputed flag columns instead of re-evaluating."""
        return type(self)(
            Rule(rule.name, rule.dimension, F.col(quoted(rule.flag_name)))
            for rule in self
        )

    @cached_property
    def by_dimension(self) -> Self:
        """One combined rule per dimension, which fails if any rule in that dimension fails."""
        return type(self)(
            Rule(
                name,
                name,
                ~any_of(rule.fails for rule in self if rule.dimension == name),
            )
            for name in dict.fromkeys(rule.dimension for rule in self)
        )


def not_null(name: str, column: ColumnOrName, dimension: str = COMPLETENESS) -> Rule:
    """Require a non-null value."""
    return Rule(name, dimension, F.isnotnull(column))


def greater_than(
    name: str, column: ColumnOrName, limit: float, dimension: str = VALIDITY
) -> Rule:
    """Require a value strictly greater than ``limit``. NaN is greater than any number."""
    return Rule(name, dimension, as_column(column) > limit)


def at_most(
    name: str, column: ColumnOrName, limit: float, dimension: str = ACCURACY
) -> Rule:
    """Require a value less than or equal to ``limit``. NaN is greater than any number."""
    return Rule(name, dimension, as_column(column) <= limit)


def in_range(
    name: str, column: ColumnOrName, low: float, high: float, dimension: str = VALIDITY
) -> Rule:
    """Require a value between ``low`` and ``high``, inclusive."""
    return Rule(name, dimension, as_column(column).between(low, high))


def one_of(
    name: str, column: ColumnOrName, values: Iterable, dimension: str = VALIDITY
) -> Rule:
    """Require the value to be one of ``values``. Nulls in ``values`` are ignored."""
    return Rule(
        name, dimension, as_column(column).isin([v for v in values if v is not None])
    )


def after(
    name: str, later: ColumnOrName, earlier: ColumnOrName, dimension: str = CONSISTENCY
) -> Rule:
    """Require ``later`` to be strictly after ``earlier``, at full timestamp precision."""
    return Rule(name, dimension, as_column(later) > as_column(earlier))


def duration_within(
    name: str,
    duration_seconds: ColumnOrName,
    max_hours: float,
    dimension: str = VALIDITY,
) -> Rule:
    """Require a duration in whole seconds between one second and ``max_hours``, inclusive."""
    return in_range(name, duration_seconds, 1, max_hours * HOUR_SECONDS, dimension)


def in_period(
    name: str,
    column: ColumnOrName,
    start: TimestampLike,
    end: TimestampLike,
    dimension: str = TIMELINESS,
) -> Rule:
    """Require a timestamp between ``start`` (inclusive) and ``end`` (exclusive)."""
    return Rule(name, dimension, within_period(column, start, end))
