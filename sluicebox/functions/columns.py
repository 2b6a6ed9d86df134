"""Helpers for quoting, combining and hashing columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, preventing ``${variable}`` substitution."""
    escapes = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})
    return f"'{text.translate(escapes)}'"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    # Build a balanced tree so that hundreds of conditions do not overflow the analyzer's stack.
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or zero if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def to_bitmask(conditions: Iterable[Column]) -> Column:
    """Pack up to 63 non-null conditions into a bitmask, least significant bit first."""
    bits = (
        F.shiftleft(condition.cast("long"), bit)
        for bit, condition in enumerate(conditions)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, F.lit(0).cast("long"))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a null-aware 64-bit hash of the columns.

    Spark's hash functions skip nulls, so ``(null, 1)`` and ``(1, null)`` would otherwise collide.
    """
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))
