"""Column expressions for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    make_dt_interval,
    minute,
    regexp_extract,
    substring,
    substring_index,
    to_date,
    when,
)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"\A((?!0000)\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?)"
    rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to UTC, allowing ``T``, fractional seconds, ``Z`` or an offset.

    Returns null for any other format and for invalid dates.
    """
    local_ts = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6)
    has_offset = offset.startswith("+") | offset.startswith("-")
    return local_ts - when(has_offset, offset).otherwise("00:00").try_cast(
        "interval hour to minute"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (col(end) - col(start)).cast("decimal(18, 6)").cast("double")


def format_timestamp(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(col(ts_col).cast("string"), ".", 1)


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_date(ts_col).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts_col))


def truncate_to_minute(ts_col: str) -> Column:
    """Truncate a timestamp to the start of the minute."""
    return truncate_to_hour(ts_col) + make_dt_interval(mins=minute(ts_col))
