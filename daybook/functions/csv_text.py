"""Parse CSV records and fields from a string column, where Spark's file reader cannot be used.

`from_csv` needs the field count in advance, but ragged records have varying field counts.
All quantifiers are possessive, so regex stack usage does not grow with input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quoted field may span lines only if its closing quote ends the field.
_FIELD = rf'(?:{_QUOTED}(?=,|\r?\n|\r?\z)|"(?:[^"\n]++|"")*+")?+{_UNQUOTED}'
_SKIPPED = r"(?:\A\uFEFF)?+(?:\r?\n)*+"
_RECORD = rf"\G{_SKIPPED}(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf"\G((?:{_QUOTED})?+[^,]*+),"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line endings, the byte-order mark and empty lines."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_RECORD), 1)


def extract_header(text: Column) -> Column:
    """Return the header record, or null if the file has no records."""
    return F.nullif(F.regexp_extract(text, rf"\A{_RECORD}", 1), F.lit(""))


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return, if any, left after splitting on line feeds."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), text.rlike(_UNCLOSED_QUOTE)).otherwise(
        starts_in_quotes
    )


def has_valid_closing_quote(line: Column) -> Column:
    """Check whether a continuation line's closing quote ends the field; null if it has none."""
    pattern = r'\A(?:[^"]++|"")*+"'
    return F.when(
        line.contains('"') & line.rlike(pattern), line.rlike(rf"{pattern}(?:,|\r?\z)")
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
