"""Date and timestamp helpers.

All timestamps are timezone-naive and hold either UTC or local time. Spark's ``date_format``,
``date_trunc`` and ``timestampdiff`` would convert such values using the session time zone, so
they are avoided here.
"""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_sub,
    dayofweek,
    element_at,
    expr,
    from_utc_timestamp,
    instr,
    lit,
    month,
    rpad,
    timestamp_seconds,
    unix_seconds,
    weekofyear,
    when,
    year,
)
from pyspark.sql.types import DayTimeIntervalType

LOCAL_ZONE = "America/Chicago"

WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
WEEKDAY_WIDTH = 9

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?"

# Count seconds from the minimum date so they are never negative and truncation rounds down.
_ORIGIN = datetime.min
_EPOCH = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def as_local(moment: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Convert a UTC datetime to naive local time in ``zone``."""
    return (
        as_utc(moment)
        .replace(tzinfo=UTC)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
    )


def get_week_start(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def time_literal(moment: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal, independent of the system time zone."""
    return lit(as_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from ``duration``."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def to_local(utc_col: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert the UTC timestamp column ``utc_col`` to local time in ``zone``.

    This is three times as fast as ``convert_timezone``, which looks up both zones for each row.
    """
    seconds = epoch_seconds(col(utc_col))
    offset = (
        unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone)) - seconds
    )
    return col(utc_col) + offset.cast(DayTimeIntervalType(DayTimeIntervalType.SECOND))


def weekday_name(day: Column | str) -> Column:
    """Return the English weekday name, right-padded with spaces to nine characters."""
    names = array(*[lit(name.ljust(WEEKDAY_WIDTH)) for name in WEEKDAYS])
    return element_at(names, dayofweek(day))


def weekday_label(day: Column | str) -> Column:
    """Return a sortable weekday label, from ``0_Sun`` to ``6_Sat``."""
    labels = array(*[lit(f"{index}_{name[:3]}") for index, name in enumerate(WEEKDAYS)])
    return element_at(labels, dayofweek(day))


def sunday_week_number(day: Column | str) -> Column:
    """Return the ISO week number of the Sunday on or before ``day``, so weeks start on Sunday."""
    return weekofyear(date_sub(day, dayofweek(day) - 1))


def month_index(day: Column | str) -> Column:
    """Return an index that increments by one each calendar month."""
    return year(day) * 12 + month(day) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def _seconds_since_origin(time: Column) -> Column:
    return (time - time_literal(_ORIGIN)).cast("long")


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the bucket index of ``time``. Buckets align to midnight if ``width`` evenly divides a day."""
    return call_function("div", _seconds_since_origin(time), lit(width // _SECOND))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return time_literal(_ORIGIN) + interval_literal(width) * bucket


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return _seconds_since_origin(time) - (_EPOCH - _ORIGIN) // _SECOND


def parse_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff][Z]`` timestamp; null for any other input."""
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date; null for any other input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_time(time: Column) -> Column:
    """Format ``time`` as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds if nonzero."""
    text = time.cast("string")
    dot_pos = instr(text, ".")
    return when(dot_pos > 0, rpad(text, dot_pos + 6, "0")).otherwise(text)
