"""Timestamp parsing and arithmetic. Everything is in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    find_in_set,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_millis,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_RFC_1123_PATTERN = (
    rf"({'|'.join(_WEEKDAYS)}), \d\d ({'|'.join(_MONTHS)}) {_YEAR} \d\d:\d\d:\d\d GMT"
)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime | int) -> Column:
    """Build a timestamp literal from a timezone-aware datetime or epoch microseconds."""
    return timestamp_micros(
        lit(to_micros(value) if isinstance(value, datetime) else value)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def truncate_to_millis(time_col: Column | str) -> Column:
    """Truncate a timestamp to milliseconds, the precision of the article table's key."""
    return timestamp_millis(unix_millis(time_col))


def iso_time(text: str) -> Column:
    """Parse an ISO date or timestamp, truncated to milliseconds; null for any other input.

    The time zone defaults to UTC and the time to midnight. The format is validated first, because
    a plain cast would read a number such as ``12345`` as a year.
    """
    raw = col(text)
    default_suffix = (
        when(raw.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"), "")
        .when(raw.rlike(rf"^{_DATE}{_TIME}\z"), "Z")
        .when(raw.rlike(rf"^{_DATE}\z"), "T00:00:00Z")
    )
    return truncate_to_millis(concat(raw, default_suffix).try_cast("timestamp"))


def mail_time(text: str) -> Column:
    """A time shaped exactly like ``Tue, 05 Mar 2024 09:30:00 GMT``; the weekday is not checked."""
    raw = col(text)
    day = raw.substr(6, 2)
    year = raw.substr(13, 4)
    time_of_day = raw.substr(18, 8)
    month = find_in_set(raw.substr(9, 3), lit(",".join(_MONTHS)))
    iso = format_string("%s-%02d-%sT%sZ", year, month, day, time_of_day)
    return when(raw.rlike(rf"^{_RFC_1123_PATTERN}\z"), iso.try_cast("timestamp"))


def epoch_time(text: str) -> Column:
    """Parse a string of exactly ten digits as epoch seconds."""
    raw = col(text)
    return when(raw.rlike(r"^\d{10}\z"), timestamp_seconds(raw.try_cast("bigint")))


def period_number(time_col: str, length: timedelta) -> Column:
    """Return the index of the timestamp's period, counting periods of ``length`` from the epoch."""
    return floor_div(unix_micros(time_col), to_micros(length))


def period_start(time_col: str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, such as the start of the hour."""
    return timestamp_micros(period_number(time_col, length) * to_micros(length))


def utc_date(time_col: str) -> Column:
    """Return the timestamp's UTC calendar date."""
    return date_from_unix_date(period_number(time_col, DAY))


def utc_week(time_col: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(time_col), "week")


def week_of(timestamp: datetime) -> date:
    """Return the equivalent of :func:`utc_week` for a timezone-aware datetime."""
    day = timestamp.astimezone(UTC).date()
    return day - timedelta(days=day.weekday())


def utc_month(time_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time_col), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the whole units from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(micros_between(start, end), to_micros(unit))
