"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) values.

Spark's ``date_format``, ``date_trunc`` and ``unix_timestamp`` interpret a naive value in the
session time zone and shift it if it falls in a DST gap. These helpers avoid that conversion, so
their results do not depend on the session time zone.
"""

from datetime import datetime, time, timedelta
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from labcohort.functions import ColumnOrName, as_column

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_SECONDS_PER_DAY = 24 * 60 * 60
_EPOCH_OFFSET_SECONDS = (datetime(1970, 1, 1) - datetime.min).days * _SECONDS_PER_DAY


def now(zone: str) -> datetime:
    """Return the current local time in ``zone`` as a naive datetime."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss``, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def local_to_utc(local: ColumnOrName, zone: str) -> Column:
    """Convert local time in ``zone`` to UTC.

    Times in a DST gap shift forward; ambiguous times resolve to the earlier instant.
    """
    return convert_timezone(lit(zone), lit("UTC"), local)


def utc_to_local(utc: ColumnOrName, zone: str) -> Column:
    """Convert UTC to local time in ``zone``."""
    seconds = _epoch_seconds(utc)
    return as_column(utc) + (_to_local_seconds(seconds, zone) - seconds).cast(
        "interval second"
    )


def as_instant(utc: Column) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware one, to compare with aware columns."""
    return concat(utc.cast("string"), lit("Z")).cast("timestamp")


def as_utc(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    since_epoch = interval(timedelta(microseconds=1)) * unix_micros(instant)
    return timestamp(datetime(1970, 1, 1)) + since_epoch


def local_date(utc: ColumnOrName, zone: str) -> Column:
    """Return the calendar date in ``zone`` for a UTC timestamp."""
    days = floor(_to_local_seconds(_epoch_seconds(utc), zone) / _SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def format_datetime(
    ts: ColumnOrName, style: Literal["date", "datetime", "stamp"] = "datetime"
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``yyyyMMddHHmmss``."""
    text = as_column(ts).cast("string")
    match style:
        case "date":
            return substring_index(text, " ", 1)
        case "datetime":
            return substring_index(text, ".", 1)
        case "stamp":
            return translate(substring_index(text, ".", 1), "-: ", "")
    raise ValueError(f"unknown style {style!r}")


def at_time_of_day(day: ColumnOrName, time_of_day: time) -> Column:
    """Combine the date part of ``day`` with the given time of day."""
    since_midnight = datetime.combine(datetime.min, time_of_day) - datetime.min
    return as_column(day).cast("date").cast("timestamp_ntz") + interval(since_midnight)


def start_of_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(ts).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(ts))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return a timestamp's bucket index. ``width`` must be a positive whole number of seconds."""
    if width <= timedelta(0) or width.microseconds:
        raise ValueError(f"expected a positive whole number of seconds, got {width}")
    return floor(_epoch_seconds(ts) / width.total_seconds())


def _epoch_seconds(ts: ColumnOrName) -> Column:
    """Return Unix epoch seconds. Counting from year 1 ensures pre-1970 values also round down."""
    return seconds_between(timestamp(datetime.min), ts) - _EPOCH_OFFSET_SECONDS


def _to_local_seconds(seconds: Column, zone: str) -> Column:
    # Five times faster than convert_timezone, which re-parses both zone names for every row.
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))
