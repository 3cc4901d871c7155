"""UTC date arithmetic, plus parsing and formatting of wire-format dates and timestamps.

Everything is computed from the epoch, so the session's time zone has no effect on results.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from eventweir.functions.columns import ColumnOrName, to_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INSTANT_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)"


def utc_date(timestamp: ColumnOrName) -> Column:
    days = floor(unix_seconds(timestamp) / (DAY // SECOND))
    return date_from_unix_date(days.cast("int"))


def start_of_date(date: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(date) * lit(DAY))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def floor_time(timestamp: ColumnOrName, window_micros: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of `window_micros` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(window_micros)))


def shift_time(timestamp: ColumnOrName, micros: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / SECOND


def format_utc_instant(timestamp: ColumnOrName) -> Column:
    """An instant as text like 2025-03-04T09:30:00Z, fractions cut off."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc_ntz = epoch + expr("interval 1 second") * unix_seconds(timestamp)
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def parse_iso_instant(text: str) -> datetime.datetime:
    """Parse an ISO date or timestamp from a setting, defaulting to UTC if it has no time zone."""
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def instant_literal(text: str) -> Column:
    return lit(parse_iso_instant(text))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DDThh:mm:ss[.ffffff] with Z or an offset as a timestamp; null for anything else."""
    return when(
        to_column(text).rlike(rf"\A{_INSTANT_PATTERN}\z"),
        to_column(text).try_cast("timestamp"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DD as a date; null for anything else."""
    return when(
        to_column(text).rlike(rf"\A{_DATE_PATTERN}\z"), to_column(text).try_cast("date")
    )
