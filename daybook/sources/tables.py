"""Raw tables: Parquet copies of all delivered data, stored under one directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import CLICKSTREAM, DATASETS, INGEST_DATE, TRANSACTIONS, Dataset
from daybook.filesystem import escape_glob
from daybook.frames import collect_distinct_dates, is_in_dates, union_all
from daybook.functions.names import is_working
from daybook.functions.values import parse_id
from daybook.operators.cleaning import (
    current_transactions,
    deduplicate_clicks,
    parse_columns,
)
from daybook.rates.book import ExchangeRates
from daybook.sinks.day_table import DatePartitionedTable
from daybook.sources.deliveries import MALFORMED_SCHEMA, is_malformed, unfit_records
from daybook.sources.responses import RESPONSES_SCHEMA

log = logging.getLogger(__name__)

SCHEMAS = {
    "clickstream_raw": CLICKSTREAM.raw_schema,
    "transactions_raw": TRANSACTIONS.raw_schema,
    "transactions_resent": TRANSACTIONS.raw_schema,
    "csv_files": (
        "file_id bigint, dataset string, ingest_date date, file_name string, file_text string"
    ),
    "rate_responses": RESPONSES_SCHEMA,
    "run_log": (
        "dataset string, rows_in bigint, rows_out bigint, validation_status string,"
        " logged_at string"
    ),
    "alert_log": "line_no bigint, line_text string",
    "partner_clicks": f"record_id bigint, {CLICKSTREAM.as_text('bigint').raw_schema}",
    "partner_transactions": f"record_id bigint, {TRANSACTIONS.as_text('bigint').raw_schema}",
}

_BYTES_PER_RECORD = 80


class RawTables:
    """Access to the raw tables at `<folder>/<name>.parquet` and common views derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self._path(name))
        )

    def raw(self, dataset: Dataset) -> DataFrame:
        return self.read(f"{dataset.name}_raw")

    def keep(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite the raw table's partitions for a CSV delivery's dates, including extra columns.

        Malformed records are written with all their fields to the quarantine table (see `unfit`).
        """
        ids = {
            n: parse_id(F.col(n))
            for n, dtype in dataset.types.items()
            if dtype == "bigint"
        }
        table = DatePartitionedTable(
            self._spark, self._path(f"{dataset.name}_raw"), dataset.raw_schema
        )
        is_valid = ~is_malformed(df)
        valid_df = (
            df.filter(is_valid).drop(*filter(is_working, df.columns)).withColumns(ids)
        )
        counts = (
            df.groupBy(INGEST_DATE)
            .agg(F.count_if(is_valid), F.count_if(~is_valid))
            .collect()
        )
        table.replace_counted_days(valid_df, {day: n_rows for day, n_rows, _ in counts})
        quarantine = self.unfit(dataset)
        malformed_counts = {day: n_rows for day, _, n_rows in counts}
        quarantine.replace_counted_days(unfit_records(df), malformed_counts)
        if total := sum(malformed_counts.values()):
            log.warning(
                "%s: %d unfit record(s) are kept in %s",
                dataset.name,
                total,
                quarantine.path,
            )

    def unfit(self, dataset: Dataset) -> DatePartitionedTable:
        return DatePartitionedTable(
            self._spark, self._path(f"{dataset.name}_unfit"), MALFORMED_SCHEMA
        )

    def uploads(self) -> DataFrame:
        return self.read("csv_files")

    def dates(self, dataset: Dataset) -> list[date]:
        """Return the dates that have a delivery."""
        return collect_distinct_dates(self.raw(dataset), INGEST_DATE)

    def sizes(self, dataset: Dataset) -> dict[date, int]:
        """Estimate the CSV size of each date's delivery in bytes."""
        counts = self.raw(dataset).groupBy(INGEST_DATE).count().collect()
        return {day: _BYTES_PER_RECORD * n_rows for day, n_rows in sorted(counts)}

    def delivered(
        self,
        dataset: Dataset,
        run_dates: Collection[date] | None = None,
        on_trust: bool = False,
    ) -> DataFrame:
        """Return raw rows, optionally filtered to `run_dates`. `on_trust` is ignored for tables."""
        df = self.read(f"{dataset.name}_raw")
        return (
            df if run_dates is None else df.filter(is_in_dates(INGEST_DATE, run_dates))
        )

    def values(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return typed rows, including duplicates, with the given `columns` (default: all)."""
        df = self.raw(dataset).select(*columns) if columns else self.delivered(dataset)
        return parse_columns(df, dataset)

    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Return typed rows, deduplicated within each delivery."""
        return self.values(dataset).distinct()

    def clicks(self) -> DataFrame:
        return deduplicate_clicks(self.values(CLICKSTREAM))

    def current_transactions(self) -> DataFrame:
        return current_transactions(self.values(TRANSACTIONS))

    def converted_transactions(self) -> DataFrame:
        """Return each delivery's cleaned transactions with amounts converted to USD."""
        return self.rates().convert(self.cleaned(TRANSACTIONS))

    def rates(self) -> ExchangeRates:
        return ExchangeRates(self.read("rate_responses"))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def union_dataset_reports(build_report: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Build a report for each dataset and union the results with a leading `dataset` column."""
    return union_all(
        build_report(dataset).select(F.lit(name).alias("dataset"), "*")
        for name, dataset in DATASETS.items()
    )
