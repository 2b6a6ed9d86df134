"""Strict parsing of numbers and timestamps from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from sluicebox.functions.columns import ColumnOrName
from sluicebox.functions.times import ntz_to_utc

# Accepted formats. A plain cast would also allow 'NaN', scientific notation and date-only strings.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
)


def has_text(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty after trimming spaces. Null input returns false."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def parse_strictly(text: ColumnOrName, data_type: DataType) -> Column:
    """Trim spaces and parse as ``data_type``, returning null if the format is invalid."""
    trimmed = F.trim(text)
    if isinstance(data_type, IntegralType):
        return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return F.when(trimmed.rlike(TIMESTAMP_PATTERN), ntz_to_utc(trimmed))
    if isinstance(data_type, StringType):
        return F.when(trimmed != "", trimmed)
    raise ValueError(f"no strict text form is defined for {data_type.simpleString()}")
