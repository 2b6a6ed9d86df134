"""Date and time arithmetic in UTC.

Spark's ``hour``, ``to_date`` and ``date_trunc`` use the session time zone. These helpers use
epoch seconds instead, so their results are the same in every session.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

TimestampLike = datetime | str


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def instant(moment: TimestampLike) -> datetime:
    """Convert an ISO string or datetime to a UTC datetime, treating naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a ``YYYY-MM`` month."""
    start = instant(datetime.strptime(month, "%Y-%m"))
    return start, start.replace(
        year=start.year + start.month // 12, month=start.month % 12 + 1
    )


def within_period(
    ts: ColumnOrName, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Build a ``start <= ts < end`` predicate that supports pushdown. ``None`` means unbounded."""
    ts = as_column(ts)
    if start is None:
        return ts.isNotNull() if end is None else ts < instant(end)
    return (
        ts >= instant(start)
        if end is None
        else (ts >= instant(start)) & (ts < instant(end))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, flooring each timestamp to a whole second first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY_SECONDS))


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR_SECONDS), 24).cast("int")


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return day_start(F.trunc(utc_date(ts), "month"))


def ntz_to_utc(value: ColumnOrName) -> Column:
    """Interpret a timezone-naive timestamp or string as UTC, returning null if it is invalid."""
    return F.concat(as_column(value).cast("string"), F.lit("Z")).try_cast("timestamp")
