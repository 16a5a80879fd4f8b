"""Read CSV deliveries from a file system, resolving columns by each file's header."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import COLUMNS_SENT, INGEST_DATE, OTHER_FIELDS, Dataset
from daybook.filesystem import FileSystem, list_date_partitions, escape_glob
from daybook.frames import create_local_df, is_in_dates, union_all
from daybook.functions.csv_text import split_fields
from daybook.functions.names import is_working
from daybook.functions.values import non_missing_to_json, null_if_missing, parse_id
from daybook.operators.cleaning import COPY_COUNT
from daybook.quality.time_formats import with_inferred_timestamps
from daybook.sources.layouts import (
    DOUBT,
    OPEN_QUOTE,
    CsvLayout,
    group_files_by_layout,
    read_records,
)

log = logging.getLogger(__name__)

# Holds the file, raw text and reason for records that can't be parsed losslessly; otherwise null.
MALFORMED = "__unfit"
OVERLONG, BAD_ID = "overlong", "bad_id"
MALFORMED_SCHEMA = (
    "file string, record_no bigint, fields array<string>, reason string, n_copies bigint,"
    f" {INGEST_DATE} date"
)

# Source columns with one of these names are renamed with a suffix.
RESERVED_NAMES = (
    "",
    "_metadata",
    INGEST_DATE,
    "amount_in_usd",
    "validation_status",
    "reasons",
    OTHER_FIELDS,
)


class IrregularFilesError(Exception):
    """Raised when optimistically read files violate the one-record-per-line assumption."""


class DeliverySource(Protocol):
    """Source of input deliveries for a daily run."""

    def dates(self, dataset: Dataset) -> list[date]: ...

    def sizes(self, dataset: Dataset) -> dict[date, int]: ...

    def delivered(
        self,
        dataset: Dataset,
        run_dates: Collection[date] | None = None,
        on_trust: bool = False,
    ) -> DataFrame: ...


class CsvDeliverySource:
    """Deliveries as CSV files in `<root>/<dataset>/ingest_date=YYYY-MM-DD/`.

    With `guess_times`, each delivery may write its times in any of the known formats.
    """

    def __init__(self, spark: SparkSession, root: str, guess_times: bool = False):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._guess_times = guess_times

    def folder(self, dataset: Dataset) -> str:
        return f"{self._root}/{dataset.name}"

    def dates(self, dataset: Dataset) -> list[date]:
        """Return the dates that have a partition directory."""
        return list(self._day_folders(dataset))

    def sizes(self, dataset: Dataset) -> dict[date, int]:
        """Return the size of each date partition in bytes."""
        fs = FileSystem(self._spark, self._root)
        prefix = f"{self.folder(dataset)}/{INGEST_DATE}"
        return {day: fs.size(f"{prefix}={day}") for day in self.dates(dataset)}

    def delivered(
        self,
        dataset: Dataset,
        run_dates: Collection[date] | None = None,
        on_trust: bool = False,
    ) -> DataFrame:
        """Read records as strings, with `ingest_date` and `MALFORMED`. Missing dates yield no rows.

        `on_trust` enables an optimistic read that saves one scan of the files. The caller must
        then validate the result with `verify_optimistic_read`.
        """
        partitions = self._day_folders(dataset)
        paths = [
            path
            for day, path in partitions.items()
            if run_dates is None or day in run_dates
        ]
        files_by_layout = group_files_by_layout(
            self._spark, paths, RESERVED_NAMES, on_trust
        )
        reader = self._spark.read.option("basePath", self.folder(dataset))
        reader = reader.schema(f"value string, {INGEST_DATE} date")
        records_by_layout = {}
        columns_by_date = defaultdict(set)
        for layout, files in files_by_layout.items():
            records_by_layout[layout] = read_records(reader, layout, files, on_trust)
            for file in files:
                day = re.findall(rf"/{INGEST_DATE}=([\d-]+)/", file)[-1]
                columns_by_date[date.fromisoformat(day)].update(layout.names)
        df = _union_layouts(self._spark, dataset, records_by_layout, columns_by_date)
        return (
            with_inferred_timestamps(df, dataset, strict=True)
            if self._guess_times
            else df
        )

    def _day_folders(self, dataset: Dataset) -> dict[date, str]:
        return list_date_partitions(self._spark, self.folder(dataset), INGEST_DATE)


def read_delivery(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    run_date: date,
    on_trust: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as the `run_date` delivery. A missing path yields no rows."""
    ingest_date = F.lit(run_date).alias(INGEST_DATE)
    records = {
        layout: read_records(spark.read, layout, files, on_trust).select(
            "*", ingest_date
        )
        for layout, files in _discover_layouts(
            spark, path, RESERVED_NAMES, on_trust
        ).items()
    }
    columns = {name for layout in records for name in layout.names}
    return _union_layouts(
        spark, dataset, records, {run_date: columns} if records else {}
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, names, fields) for each CSV record, plus a row with null fields per header."""
    schema = "file string, names array<string>, fields array<string>"
    record_dfs, header_dfs = [], []
    for layout, files in _discover_layouts(spark, path).items():
        names = list(layout.names)
        paths_df = (
            spark.read.format("binaryFile").load(files).select("_metadata.file_path")
        )
        header_dfs.append(paths_df.toDF("file").withColumn("names", F.lit(names)))
        columns = "file_path", F.lit(names), split_fields(F.col("record"))
        records = read_records(spark.read, layout, files)
        record_dfs.append(records.select(*columns).toDF("file", "names", "fields"))
    return union_all([create_local_df(spark, [], schema), *header_dfs, *record_dfs])


def verify_optimistic_read(df: DataFrame) -> DataFrame:
    """Validate an optimistic read and drop its header rows. Other input is returned unchanged.

    Expects deduplicated rows with `COPY_COUNT`. Raises `IrregularFilesError` if a line ends inside
    a quoted field or a file repeats its header.
    """
    if DOUBT not in df.columns:
        return df
    marker = F.col(DOUBT)
    if df.filter(
        (marker == OPEN_QUOTE) | marker.isNotNull() & (F.col(COPY_COUNT) > 1)
    ).count():
        raise IrregularFilesError
    return df.filter(marker.isNull()).drop(DOUBT)


def is_malformed(df: DataFrame, reason: str | None = None) -> Column:
    """Return a predicate for malformed records, optionally by `reason`. False for non-CSV input."""
    if MALFORMED not in df.columns:
        return F.lit(False)
    return (
        F.col(MALFORMED)["reason"].eqNullSafe(reason)
        if reason
        else F.isnotnull(MALFORMED)
    )


def build_malformed_record(
    reason: Column, file: Column, record_no: Column, text: Column
) -> Column:
    """Build the `MALFORMED` struct column, which is null when `reason` is null."""
    location = file.alias("file"), record_no.cast("bigint").alias("record_no")
    record = F.struct(*location, text.alias("text"), reason.alias("reason"))
    return F.when(reason.isNotNull(), record).alias(MALFORMED)


def unfit_records(df: DataFrame) -> DataFrame:
    """Return quarantine rows: each malformed record with all its fields and occurrence count."""
    copy_count = F.col(COPY_COUNT) if COPY_COUNT in df.columns else F.lit(1)
    return (
        df.filter(is_malformed(df))
        .groupBy(MALFORMED, INGEST_DATE)
        .agg(F.sum(copy_count).alias("n_copies"))
        .select(f"{MALFORMED}.*", "n_copies", INGEST_DATE)
        .withColumn("text", split_fields(F.col("text")))
        .withColumnRenamed("text", "fields")
    )


def conform_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop malformed records, select the declared columns and pack extras into `other_fields`."""
    declared_cols = [*dataset.columns, INGEST_DATE]
    extra_cols = [
        name
        for name in df.columns
        if name not in declared_cols and not is_working(name)
    ]
    values = F.array(*(F.col(name).cast("string") for name in extra_cols))
    extra_json = (
        non_missing_to_json(F.lit(extra_cols), values)
        if extra_cols
        else F.lit(None).cast("string")
    )
    return df.filter(~is_malformed(df)).select(
        *declared_cols, extra_json.alias(OTHER_FIELDS)
    )


def _discover_layouts(
    spark: SparkSession,
    path: str,
    reserved_names: Sequence[str] = (),
    on_trust: bool = False,
) -> dict[CsvLayout, list[str]]:
    paths = [escape_glob(path)] if FileSystem(spark, path).exists(path) else []
    return group_files_by_layout(spark, paths, reserved_names, on_trust)


def _union_layouts(
    spark: SparkSession,
    dataset: Dataset,
    records: Mapping[CsvLayout, DataFrame],
    columns_by_date: Mapping[date, set[str]],
) -> DataFrame:
    """Union the records of all layouts. `columns_by_date` holds each date's source columns."""
    schema = ", ".join(f"{name} string" for name in dataset.columns)
    empty_df = create_local_df(spark, [], f"{schema}, {INGEST_DATE} date")
    df = union_all(
        [
            empty_df,
            *(
                _split_into_columns(records[layout], layout, dataset)
                for layout in records
            ),
        ]
    )

    dates_by_columns = defaultdict(list)
    for day, columns in sorted(columns_by_date.items()):
        dates_by_columns[frozenset(columns)].append(day)
        if missing := [name for name in dataset.columns if name not in columns]:
            log.warning(
                "%s of %s: steps on the absent %s are skipped",
                dataset.name,
                day,
                missing,
            )
    if dates_by_columns.keys() <= {frozenset(dataset.columns).union(*dates_by_columns)}:
        return df
    cases = (
        F.when(is_in_dates(INGEST_DATE, days), F.lit(sorted(columns)))
        for columns, days in dates_by_columns.items()
    )
    return df.withColumn(COLUMNS_SENT, F.coalesce(*cases))


def _split_into_columns(
    records: DataFrame, layout: CsvLayout, dataset: Dataset
) -> DataFrame:
    record, fields = F.col("record"), F.col("fields")
    values = {name: F.get(fields, index) for index, name in enumerate(layout.names)}
    reason = F.when(F.size(fields) > len(values), OVERLONG)
    for name, raw_value in values.items():
        if dataset.types.get(name) == "bigint":
            is_invalid_id = (
                null_if_missing(raw_value).isNotNull() & parse_id(raw_value).isNull()
            )
            reason = reason.when(is_invalid_id, BAD_ID)
    parsed_df = records.withColumn("fields", split_fields(record)).withColumn(
        "reason", reason
    )
    return parsed_df.select(
        *(value.alias(name) for name, value in values.items()),
        *records.drop("file_path", "record").columns,
        build_malformed_record(
            F.col("reason"), F.col("file_path"), F.lit(None), record
        ),
    )
