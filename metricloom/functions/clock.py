"""UTC date and time bucket helpers. Time is always passed in, never read from the system clock."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from metricloom.functions.numeric import ColumnLike, as_column

DAY_SECONDS = 86_400
QUARTER_HOUR_SECONDS = 900

DateLike = date | str


def as_date(day: DateLike) -> date:
    """Convert an ISO string to a date, passing dates through unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def epoch_seconds(value: datetime | DateLike) -> int:
    """Convert a datetime, date (at midnight) or ISO string to epoch seconds. Naive values are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return int(value.replace(tzinfo=value.tzinfo or timezone.utc).timestamp())


def epoch_to_date(seconds: int) -> date:
    """Convert epoch seconds to a UTC date."""
    return datetime.fromtimestamp(seconds, timezone.utc).date()


def timestamp_literal(seconds: int) -> Column:
    """Create a timestamp literal from epoch seconds."""
    return timestamp_seconds(lit(seconds))


def within_days(
    timestamp: ColumnLike, start_date: DateLike | None, end_date: DateLike | None
) -> Column:
    """Check whether the timestamp is within an inclusive date range. None leaves that side unbounded.

    Uses a simple range predicate on the column to allow predicate pushdown.
    """
    timestamp = as_column(timestamp)
    in_range = lit(True)
    if start_date is not None:
        in_range &= timestamp >= timestamp_literal(epoch_seconds(start_date))
    if end_date is not None:
        in_range &= timestamp < timestamp_literal(epoch_seconds(end_date) + DAY_SECONDS)
    return in_range


def is_one_of_days(column: str, days: Iterable[date]) -> Column:
    """Check whether a date or timestamp column falls on one of the given days."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"CAST({column} AS DATE) IN ({literals})") if literals else lit(False)


def days_between(start_date: DateLike, end_date: DateLike) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    start_date, end_date = as_date(start_date), as_date(end_date)
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def epoch_to_date_column(
    epoch_time: ColumnLike, units_per_day: int = DAY_SECONDS
) -> Column:
    """Convert an epoch time column to a UTC date. ``units_per_day`` sets the time unit, which defaults to seconds."""
    return date_from_unix_date(
        floor(as_column(epoch_time) / units_per_day).try_cast("int")
    )


def time_bucket_index(
    timestamp: ColumnLike, seconds: int = QUARTER_HOUR_SECONDS
) -> Column:
    """Return the index of the timestamp's time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(as_column(timestamp).cast("timestamp")) / seconds)


def bucket_start(timestamp: ColumnLike, seconds: int = QUARTER_HOUR_SECONDS) -> Column:
    """Truncate the timestamp to the start of its time bucket."""
    return timestamp_seconds(time_bucket_index(timestamp, seconds) * seconds)
