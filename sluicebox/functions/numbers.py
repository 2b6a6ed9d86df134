"""Percentage and arithmetic helpers that handle empty, very large or non-finite input."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName, as_column


def percent_of(
    part: ColumnOrName, total: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero.

    The result is rounded half to even if ``digits`` is set.
    """
    percent = F.try_divide(as_column(part) * 100.0, total)
    return percent if digits is None else F.bround(percent, digits)


def percent_change(new: ColumnOrName, old: ColumnOrName, digits: int = 2) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return F.round(percent_of(as_column(new) - as_column(old), old), digits)


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents using decimal half-up rounding: 1.005 becomes 101."""
    # Spark's round converts via a decimal string, which is slow, so use it only near a tie.
    scaled = as_column(amount) * 100
    near_half = F.abs(scaled - F.rint(scaled)) > 0.49
    return F.rint(F.when(near_half, F.round(amount, 2) * 100).otherwise(scaled)).cast(
        "long"
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinities and NaN with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def exact_product(*factors: ColumnOrName | int) -> Column:
    """Multiply counts without overflow or rounding, to compare two ratios as exact fractions."""
    columns = (F.lit(f) if isinstance(f, int) else as_column(f) for f in factors)
    return reduce(operator.mul, (column.cast("decimal(19, 0)") for column in columns))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide integers exactly over the full 64-bit range, including negative values."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))
