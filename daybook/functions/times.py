"""Timestamp and UTC date helpers. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years outside this range are treated as invalid.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_ISO_TIME = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)?+)?+\z"
)
_DATE_LENGTH = len("YYYY-MM-DD")
_SECONDS_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_OFFSET_LENGTH = len("+HH:MM")
_MICROS_BEFORE_EPOCH = 10**17


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, defaulting to UTC. Return null if invalid.

    The regex rejects partial values that a plain cast would accept, such as `2024` or `10:15:00`.
    """
    in_year_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    has_zone = text.endswith("Z") | F.substring(text, -_OFFSET_LENGTH, 1).isin("+", "-")
    # The cast defaults to the session time zone. The optimizer constant-folds the first condition.
    zoned_text = (
        F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text)
        .when(F.octet_length(text) == _DATE_LENGTH, F.concat(text, F.lit("T00:00:00Z")))
        .when(has_zone, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(
        in_year_range & text.rlike(_ISO_TIME), zoned_text.try_cast("timestamp")
    )


def time_bucket(instant: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `instant`, counted from the epoch."""
    width_micros = to_micros(width)
    # `div` truncates toward zero, so shift values to be positive and subtract the offset afterward.
    offset = _MICROS_BEFORE_EPOCH // width_micros + 1
    return (
        F.call_function(
            "div", F.unix_micros(instant) + offset * width_micros, F.lit(width_micros)
        )
        - offset
    )


def shift_timestamp(instant: Column, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(time_bucket(instant, timedelta(hours=1)), F.lit(24)).cast("int")


def hour_start(instant: Column) -> Column:
    return F.timestamp_seconds(time_bucket(instant, timedelta(hours=1)) * 3600)


def utc_midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def format_utc(instant: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`, omitting a zero fraction."""
    epoch_micros = F.unix_micros(instant)
    utc_ntz = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    fraction = F.pmod(epoch_micros, F.lit(1_000_000))
    fraction_suffix = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        F.substring(utc_ntz.cast("string"), 1, _SECONDS_LENGTH),
        F.when(fraction != 0, fraction_suffix).otherwise(""),
        F.lit("+00:00"),
    )
