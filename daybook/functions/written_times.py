"""Detect and parse common timestamp formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.frames import evaluate_once
from daybook.functions.times import FIRST_YEAR, LAST_YEAR, parse_time

MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"

_MONTHS = (
    "january february march april may june july august september october november december"
).split()

_YEAR = r"(?<y>\d{4})"
_MONTH = r"(?<m>\d\d?)"
_DAY = r"(?<d>\d\d?)"
_MONTH_NAME = f"(?<m>(?i:{'|'.join([*_MONTHS, *(name[:3] for name in _MONTHS)])}))"
_WEEKDAY = "(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?"
_TIME_OF_DAY = (
    r"(?<h>\d\d?):(?<mi>[0-5]\d)(?::(?<s>[0-5]\d)(?:\.(?<f>\d{1,6}))?)?(?: (?<half>[AP])M)?"
    r"(?: ?(?:Z|UTC|GMT|(?<sign>[+-])(?<oh>\d\d)(?::?(?<om>[0-5]\d))?))?"
)
_ALL_PARTS = "${y},${m},${d},0${h},0${mi},0${s},${f},${half},${sign}1,0${oh},0${om}"

# Each entry is (format name, regex, replacement that yields the comma-separated components).
_FORMATS = (
    ("iso", rf"{_YEAR}-(?<m>\d\d)-(?<d>\d\d)(?:[T ]{_TIME_OF_DAY})?", _ALL_PARTS),
    ("year_first", rf"{_YEAR}/{_MONTH}/{_DAY}(?: {_TIME_OF_DAY})?", _ALL_PARTS),
    (
        MONTH_FIRST,
        rf"{_MONTH}([/.-]){_DAY}\2(?<y>\d{{4}}|\d\d)(?: {_TIME_OF_DAY})?",
        _ALL_PARTS,
    ),
    (
        "month_name",
        rf"{_WEEKDAY}{_DAY} {_MONTH_NAME} {_YEAR}(?: {_TIME_OF_DAY})?",
        _ALL_PARTS,
    ),
    (
        "month_name",
        rf"{_WEEKDAY}{_MONTH_NAME} {_DAY}, {_YEAR}(?: {_TIME_OF_DAY})?",
        _ALL_PARTS,
    ),
    (
        "compact",
        r"(\d{4})(\d\d)(\d\d)(?:T(\d\d)([0-5]\d)([0-5]\d)Z?)?",
        "$1,$2,$3,0$4,0$5,0$6,,,1,0,0",
    ),
)
_PART_NAMES = (
    "format year month day hour minute second fraction half sign hours minutes".split()
)
EPOCH_DIGITS = {"epoch_seconds": 10, "epoch_millis": 13}

# Regex replacements that normalize nonstandard variants to the formats above.
_NORMALIZATION_RULES = (
    (r"(?i)\A(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?,? ", ""),
    (r"\A([A-Za-z]+)\.? (\d\d?),? ", "$2 $1 "),
    (r"\A(\d\d?)-([A-Za-z]+)-", "$1 $2 "),
    (r"\A(\d{4})\.(\d\d?)\.", "$1/$2/"),
    (r"\A(\d{4}-)(\d-)", "$10$2"),
    (r"\A(\d{4}-\d\d-)(\d)(?!\d)", "$10$2"),
    (r"\A(\d{8})(\d{6}Z?)\z", "$1T$2"),
    (r"(:\d\d\.\d{6})\d+", "$1"),
    (r"(?i)(?<=\d) ?am\b", " AM"),
    (r"(?i)(?<=\d) ?pm\b", " PM"),
)

_YEAR_NUMBER = "if(length(p.year) = 2, 1969 + pmod(int(p.year) - 69, 100), int(p.year))"
_MONTH_NUMBER = f"""
    if(p.format = 'month_name',
       string(find_in_set(lower(left(p.month, 3)), '{",".join(name[:3] for name in _MONTHS)}')),
       p.month)
"""
_HOUR = """
    CASE WHEN p.half = '' THEN if(int(p.hour) < 24, int(p.hour), NULL)
         WHEN int(p.hour) BETWEEN 1 AND 12 THEN int(p.hour) % 12 + if(p.half = 'P', 12, 0)
    END
"""
_OFFSET = "(60 * int(p.hours) + int(p.minutes))"
_MICROS_OF_DAY = f"""
    if({_OFFSET} <= 18 * 60 AND {_YEAR_NUMBER} BETWEEN {FIRST_YEAR} AND {LAST_YEAR},
       ((60L * {_HOUR} + int(p.minute) - int(p.sign) * {_OFFSET}) * 60 + int(p.second)) * 1000000
           + int(rpad(p.fraction, 6, '0')),
       NULL)
"""


def parse_epoch_time(text: Column, digits: int) -> Column:
    """Parse a Unix timestamp in seconds (10 digits), milliseconds (13) or microseconds (16)."""
    epoch_value = F.when(text.rlike(rf"\A\d{{{digits}}}\z"), text.try_cast("bigint"))
    return F.timestamp_micros(epoch_value * 10 ** (16 - digits))


def with_parsed_times(df: DataFrame, column: str, strict: bool) -> DataFrame:
    """Add the detected `__format`, parsed `__time` and alternative `__day_first` timestamp.

    Non-strict mode tolerates padding, lowercase `pm` and similar variants, and parses 16-digit
    values as epoch microseconds. Values accepted by `parse_time` skip all other patterns.
    """
    text = F.col(column)
    fallback_text = F.col("__foreign")
    epoch_digits = EPOCH_DIGITS if strict else {**EPOCH_DIGITS, "epoch_micros": 16}
    epoch_times = {
        name: parse_epoch_time(fallback_text, digits)
        for name, digits in epoch_digits.items()
    }
    fields_sql = ", ".join(
        f"get(__parts, {i}) AS {name}" for i, name in enumerate(_PART_NAMES)
    )

    def build_parts_expr(sql: str) -> Column:
        return F.expr(sql.replace("p.", "__parts."))

    def build_timestamp(month: str, day: str) -> Column:
        date_sql = f"try_cast(concat_ws('-', {_YEAR_NUMBER}, {month}, {day}) AS date)"
        return build_parts_expr(
            f"timestamp_micros(86400000000L * unix_date({date_sql}) + __micros)"
        )

    is_ambiguous = F.col("__parts.format") == MONTH_FIRST
    return (
        df.withColumn("__time", evaluate_once(parse_time(text)))
        .withColumn(
            "__foreign",
            evaluate_once(
                F.when(F.isnull("__time"), text if strict else _normalize_text(text))
            ),
        )
        .withColumn("__parts", evaluate_once(_extract_parts(fallback_text)))
        .withColumn(
            "__parts", F.expr(f"if(__parts IS NULL, NULL, struct({fields_sql}))")
        )
        .withColumn("__micros", evaluate_once(build_parts_expr(_MICROS_OF_DAY)))
        .select(
            *df.columns,
            F.coalesce(
                F.when(F.isnotnull("__time"), "iso"),
                "__parts.format",
                *(
                    F.when(timestamp.isNotNull(), name)
                    for name, timestamp in epoch_times.items()
                ),
            ).alias("__format"),
            F.coalesce(
                "__time",
                F.when(
                    F.isnotnull("__micros"), build_timestamp(_MONTH_NUMBER, "p.day")
                ),
                *epoch_times.values(),
            ).alias("__time"),
            F.when(is_ambiguous, build_timestamp("p.day", "p.month")).alias(
                "__day_first"
            ),
        )
    )


def _extract_parts(text: Column) -> Column:
    candidates = (
        F.when(
            text.rlike(rf"\A{pattern}\z"),
            F.regexp_replace(text, rf"\A{pattern}\z", f"{name},{replacement}"),
        )
        for name, pattern, replacement in _FORMATS
    )
    return F.split(F.coalesce(*candidates), ",")


def _normalize_text(text: Column) -> Column:
    text = F.trim(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return text
