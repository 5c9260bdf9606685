"""Parsing, formatting and arithmetic for timezone-naive UTC timestamps.

These functions avoid ``TimestampType``, so the session time zone and its daylight-saving
gaps never affect a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    convert_timezone,
    expr,
    floor,
    lit,
    lower,
    regexp_extract,
    substring,
    try_add,
    try_make_timestamp_ntz,
    upper,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
YEAR = 365 * DAY
MICROS_PER_SECOND = 1_000_000

# Month names used by the results site, matched case-insensitively.
MONTHS = (
    "january february march april may june july august september october november december"
).split()

_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_MONTH_AND_DAY = r"\A\s*(\p{Alpha}+)\s+(\d\d?)\s*\z"
_CLOCK_TIME = r"(?i)\A\s*(0?[1-9]|1[0-2]):([0-5]\d)([AP])M\s*(?:ET)?\s*\z"


def timestamp(text: str) -> Column:
    """A constant time, written like ``2020-06-06 00:00:00``."""
    return lit(text).cast("timestamp_ntz")


def utc_timestamp(time: datetime) -> Column:
    """Create a UTC timestamp literal. Naive datetimes are assumed to be in UTC."""
    naive_utc = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    return timestamp(naive_utc.isoformat())


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr("INTERVAL 1 MINUTE") * count


def days(count: Column | int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return expr("INTERVAL 24 HOUR") * count


def whole_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def exact_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (exact_seconds(timestamp("1970-01-01"), time) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def time_bucket(time: Column, seconds: int) -> Column:
    """Return the chronological index of the ``seconds``-wide bucket containing ``time``."""
    return floor(whole_seconds(timestamp("0001-01-01"), time) / seconds)


def truncate_to_hour(time: Column) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return time.cast("date").cast("timestamp_ntz") + minutes(F.hour(time) * 60)


def format_iso(time: Column) -> Column:
    """Format ``time`` in the odds feed's ISO 8601 format: ``2020-09-11T00:20:00Z``."""
    text = time.cast("string")
    return concat(substring(text, 1, 10), lit("T"), substring(text, 12, 8), lit("Z"))


def parse_iso(text: Column) -> Column:
    """Parse the output of ``format_iso``; return null for other formats or invalid timestamps."""
    return when(text.rlike(_ISO_TIME), substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_local_kickoff(
    date_text: Column,
    time_text: Column,
    season: Column,
    next_year_months: Sequence[int],
) -> Column:
    """Parse a local kickoff from text like ``January 3`` and ``1:00PM ET``; null if invalid.

    ``season`` is the year the season starts, so ``next_year_months`` fall in the following year.
    """
    month_name = lower(regexp_extract(date_text, _MONTH_AND_DAY, 1))
    month = array_position(lit(MONTHS), month_name).cast("int")
    day = regexp_extract(date_text, _MONTH_AND_DAY, 2).try_cast("int")
    is_pm = upper(regexp_extract(time_text, _CLOCK_TIME, 3)) == "P"
    hour = (
        regexp_extract(time_text, _CLOCK_TIME, 1).try_cast("int") % 12
        + is_pm.cast("int") * 12
    )
    minute = regexp_extract(time_text, _CLOCK_TIME, 2).try_cast("int")
    year = try_add(season, month.isin(*next_year_months).cast("int"))
    return try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))


def to_utc(local_time: Column, zone: str) -> Column:
    """Convert a local time in ``zone`` to UTC. Ambiguous DST times resolve to daylight time."""
    return convert_timezone(lit(zone), lit("UTC"), local_time)
