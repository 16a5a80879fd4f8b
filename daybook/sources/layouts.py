"""Detect CSV layouts and read records with the same parsing rules regardless of file size.

Each line is one record, unless a quoted field continues past the line break and closes on a later
line. Files with no line ending inside quotes are read line by line. The rest use the slower
`multiline` parser, which returns the same records for files that both can handle.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from daybook.filesystem import FileSystem, escape_glob
from daybook.functions.csv_text import (
    ends_in_quotes,
    split_fields,
    strip_carriage_return,
)
from daybook.functions.names import standardize_names
from daybook.sources.multiline import assemble_multiline_records

# Marker column for optimistic reads: null for a data record, the file path for a line that matches
# the header, and `OPEN_QUOTE` for a line that ends inside a quoted field.
DOUBT, OPEN_QUOTE = "__doubt", ""

_FILES_PER_BATCH = 32


class CsvLayout(NamedTuple):
    names: tuple[str, ...]
    # The raw header line if each remaining line is exactly one record, otherwise None.
    header: bytes | None


def group_files_by_layout(
    spark: SparkSession,
    paths: Sequence[str],
    reserved_names: Sequence[str] = (),
    optimistic: bool = False,
) -> dict[CsvLayout, list[str]]:
    """Group the files under `paths` by layout for `read_records`, skipping those with no header.

    Like Spark's file index, the result holds one entry per file. The number of Spark jobs is
    independent of the file count. With `optimistic`, only each file's header is inspected.
    """
    if not paths:
        return {}
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    files = {_uri_to_path(uri): unquote(uri) for uri in sorted(lines.inputFiles())}
    with ThreadPoolExecutor(_FILES_PER_BATCH) as pool:
        first_lines = pool.map(FileSystem(spark, paths[0]).first_line, files.values())
    headers = {file: line for file, line in zip(files, first_lines) if line}

    header_fields = {file: _parse_header(line) for file, line in headers.items()}
    irregular = {file for file in headers if header_fields[file] is None}
    if irregular:
        header_fields |= _read_long_headers(
            spark, [escape_glob(files[file]) for file in irregular]
        )
    if headers and not optimistic:
        irregular |= _find_irregular_files(lines, set(headers.values()))

    files_by_layout = defaultdict(list)
    for file, line in headers.items():
        names = tuple(standardize_names(header_fields[file], reserved_names))
        layout = CsvLayout(names, None if file in irregular else line)
        files_by_layout[layout].append(escape_glob(files[file]))
    return files_by_layout


def read_records(
    reader: DataFrameReader,
    layout: CsvLayout,
    files: list[str],
    optimistic: bool = False,
) -> DataFrame:
    """Return the partition columns, `file_path` and raw `record` text of each data record.

    With `optimistic`, header rows are retained and `DOUBT` is added for later validation.
    """
    lines = reader.text(files, lineSep="\n")
    if layout.header is None:
        return assemble_multiline_records(lines).filter("line_no > 0").drop("line_no")
    non_empty_lines = lines.filter(~F.col("value").isin("", "\r"))
    record = F.col("record")
    file_path = F.col("file_path")
    text = strip_carriage_return(F.col("value")).alias("record")
    records = non_empty_lines.select("*", "_metadata.file_path", text).drop("value")
    is_header = record == _string_literal(layout.header)
    if not optimistic:
        return records.filter(~is_header)
    marker = F.when(is_header, file_path).when(ends_in_quotes(record), OPEN_QUOTE)
    return records.withColumn(DOUBT, marker)


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _string_literal(line: bytes) -> Column:
    return F.lit(line).cast("string")


def _parse_header(header: bytes) -> list[str] | None:
    """Parse a header line, returning None if it is not a complete, well-formed CSV record."""
    try:
        return next(csv.reader([header.decode(errors="replace")], strict=True))
    except csv.Error:
        return None


def _read_long_headers(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    headers = assemble_multiline_records(spark.read.text(files, lineSep="\n")).filter(
        "line_no = 0"
    )
    header_rows = headers.select("file_path", split_fields(F.col("record"))).collect()
    return {_uri_to_path(uri): fields for uri, fields in header_rows}


def _find_irregular_files(lines: DataFrame, headers: set[bytes]) -> set[str]:
    """Find files with a line that ends inside quotes or a data record that matches a header."""
    line = F.col("value")
    is_header = strip_carriage_return(line).isin(*map(_string_literal, headers))
    counts = (
        lines.filter(is_header | ends_in_quotes(line))
        .groupBy("_metadata.file_path")
        .count()
    )
    return {_uri_to_path(uri) for uri, _ in counts.filter("count > 1").collect()}
