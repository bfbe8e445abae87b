"""Strict parsers for dates, timestamps and numbers in feed text.

Spark's casts are lenient (they accept ``2025-3`` as a date), so each parser validates the format first.
All parsers return null for invalid input instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.dates import epoch

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ZONE_SUFFIX_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
ISO_TIME_PATTERN = rf"\A({DATE_PATTERN}(?:\z|T\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(?:{_ZONE_SUFFIX_PATTERN})?\z"
NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d{1,3})?"

# The billing system writes timestamps like 14/Mar/2025:09:30:00 +0200.
_LOG_TIME_PATTERN = rf"\d\d/[A-Z][a-z][a-z]/(?!0000)\d{{4}}:{TIME_PATTERN} [+-]\d{{4}}"
_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _full_match_or_null(text, DATE_PATTERN).try_cast("date")


def parse_local_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp without time zone conversion."""
    return _full_match_or_null(text, f"{DATE_PATTERN} {TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring any time zone suffix."""
    return F.regexp_extract(text, ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_log_time(text: Column, apply_offset: bool = True) -> Column:
    """Parse a log-format timestamp and convert it to UTC, or keep local time if ``apply_offset`` is false."""
    validated_text = _full_match_or_null(text, _LOG_TIME_PATTERN)
    if not apply_offset:
        validated_text = F.regexp_replace(validated_text, r"[+-]\d{4}\z", "+0000")
    instant = F.try_to_timestamp(validated_text, F.lit(_LOG_TIME_FORMAT))
    return epoch() + F.unix_seconds(instant) * F.expr("INTERVAL 1 SECOND")


def parse_decimal(text: Column, scale: int) -> Column:
    """Parse a number as ``decimal(18, scale)``, rounding half away from zero. Return null on overflow."""
    return _full_match_or_null(text, NUMBER_PATTERN).try_cast(f"decimal(18,{scale})")


def parse_double(text: Column) -> Column:
    """Parse a number as a double, rejecting the literals ``NaN`` and ``Infinity``."""
    return _full_match_or_null(text, NUMBER_PATTERN).try_cast("double")


def parse_integer(text: Column) -> Column:
    """Parse an integer. Fractional values are rejected rather than truncated."""
    return _full_match_or_null(text, r"[+-]?\d+").try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings ``true`` and ``false``."""
    return F.when(text.isin("true", "false"), text == "true")


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Check whether a non-null value failed to parse. Null input is not an error."""
    return text.isNotNull() & parsed.isNull()
