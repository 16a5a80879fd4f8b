"""Pure-Python reference parsers for raw input, used to verify the Spark expressions."""

import calendar
import contextlib
import csv
import io
import math
import re
from datetime import datetime, timedelta

from daybook.functions.values import MISSING_TOKENS

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
)
_TIME_OF_DAY_PATTERN = (
    r"(\d\d?:\d\d(?::[0-5]\d(?:\.\d+)?)?)( AM| PM)?"
    r"(?: ?(?:Z|UTC|GMT|([+-])(\d\d)(?::?([0-5]\d))?))?"
)
_WEEKDAY_PATTERN = f"(?:(?:{'|'.join(calendar.day_abbr)}), )?"
_DATE_FORMATS = [
    ("iso", r"(\d{4})-(\d\d)-(\d\d)", "ymd"),
    ("year_first", r"(\d{4})/(\d\d?)/(\d\d?)", "ymd"),
    ("month_name", _WEEKDAY_PATTERN + r"(\d\d?) ([A-Za-z]+) (\d{4})", "dmy"),
    ("month_name", _WEEKDAY_PATTERN + r"([A-Za-z]+) (\d\d?), (\d{4})", "mdy"),
    *(
        (name, rf"(\d\d?)[{separator}](\d\d?)[{separator}](\d\d\d\d|\d\d)", field_order)
        for name, field_order in (("month_first", "mdy"), ("day_first", "dmy"))
        for separator in "/.-"
    ),
]


def text(value):
    return None if value in MISSING_TOKENS else value


def amount(value):
    if value is None or set(value) - set("0123456789+-.eE "):
        return None
    try:
        parsed = float(value)
    except ValueError:
        return None
    return parsed + 0.0 if math.isfinite(parsed) else None


def instant(value):
    if value is None or not re.fullmatch(_ISO_TIMESTAMP_PATTERN, value, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    offset = parsed.utcoffset() or timedelta(0)
    if abs(offset) > timedelta(hours=18) or not 1678 <= parsed.year <= 2261:
        return None
    return parsed.replace(tzinfo=None) - offset


def parse_with_matching_formats(value):
    """Return the parsed timestamp for each matching candidate format, keyed by format name."""
    if value is None or not value.isascii():
        return {}
    if value.isdigit() and len(value) in (10, 13):
        return {
            "epoch": datetime(1970, 1, 1)
            + timedelta(milliseconds=int(value.ljust(13, "0")))
        }
    value = re.sub(r"\A(\d{4})(\d\d)(\d\d)\Z", r"\1-\2-\3", value)
    value = re.sub(
        r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z?\Z", r"\1-\2-\3 \4:\5:\6", value
    )
    parsed = {}
    for name, pattern, field_order in _DATE_FORMATS:
        if match := re.fullmatch(
            rf"{pattern}(?:[ {'T' * (name == 'iso')}](.+))?", value
        ):
            with contextlib.suppress(ValueError):
                parsed[name] = _parse_date(
                    **dict(zip(field_order, match.groups()))
                ) + _parse_time_of_day(match[4])
    return parsed


def infer_timestamps(values):
    """Parse one batch of timestamp strings, resolving day/month ambiguity by majority vote."""
    candidates = [parse_with_matching_formats(value) for value in values]
    votes = {
        name: sum(name in parsed for parsed in candidates)
        for name in ("month_first", "day_first")
    }
    return [
        parsed.get(max(votes, key=votes.get), min(parsed.values(), default=None))
        for parsed in candidates
    ]


def _parse_date(y, m, d):
    year = datetime.strptime(y, "%y").year if len(y) == 2 else int(y)
    month_names = [
        name.lower() for name in (*calendar.month_name, *calendar.month_abbr)
    ]
    if not 1678 <= year <= 2261:
        raise ValueError(year)
    return datetime(
        year, int(m) if m.isdigit() else month_names.index(m.lower()) % 13, int(d)
    )


def _parse_time_of_day(text):
    if not (match := re.fullmatch(_TIME_OF_DAY_PATTERN, text or "0:00")):
        raise ValueError(text)
    time, am_pm, sign, offset_hours, offset_minutes = match.groups("")
    time_format = ":".join(["%I" if am_pm else "%H", "%M", "%S"][: time.count(":") + 1])
    parsed = datetime.strptime(
        time + am_pm, time_format + ".%f" * ("." in time) + " %p" * bool(am_pm)
    )
    offset = timedelta(hours=int(offset_hours or 0), minutes=int(offset_minutes or 0))
    if offset > timedelta(hours=18):
        raise ValueError(offset)
    return parsed - datetime(1900, 1, 1) + (offset if sign == "-" else -offset)


def records(csv_text):
    """Parse CSV text into a list of records, starting with the header."""
    lines = io.StringIO((csv_text or "").removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(lines) if record]
