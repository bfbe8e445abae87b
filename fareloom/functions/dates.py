"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return timestamp_ntz_lit(date(1970, 1, 1))


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def shift_month(base_date: date, months: int) -> date:
    """Add ``months`` to ``base_date`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("bigint")


def valid_timezone_or_null(timezone: Column) -> Column:
    """Return the time zone name if it is in the time zone database, otherwise null."""
    is_valid = (
        F.concat(F.lit("2000-01-01 00:00:00 "), timezone)
        .try_cast("timestamp")
        .isNotNull()
    )
    return F.when(timezone.rlike(r"\A[A-Za-z][\w/+-]*\z") & is_valid, timezone)


def date_in_zone(utc_time: Column, timezone: Column) -> Column:
    """Convert a UTC timestamp to a local date, or null if the time zone is null or unknown."""
    return F.convert_timezone(
        F.lit("UTC"), valid_timezone_or_null(timezone), utc_time
    ).cast("date")
