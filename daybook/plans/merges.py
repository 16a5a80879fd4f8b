"""Idempotent merges of deliveries into warehouse tables.

Every record is stored, dropped as a duplicate or superseded version, or quarantined. Populated
values from extra source columns are preserved as JSON in `other_fields`.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE, OTHER_FIELDS, Dataset
from daybook.frames import run_concurrently
from daybook.functions.times import utc_date
from daybook.operators.cleaning import VERSION_ORDER, parse_columns
from daybook.rates.book import ExchangeRates
from daybook.sinks.versioned_table import UpsertTable
from daybook.sinks.warehouse import Warehouse
from daybook.sources.deliveries import (
    MALFORMED,
    DeliverySource,
    conform_to_schema,
    unfit_records,
)

log = logging.getLogger(__name__)


class CurrentTransactions:
    """The latest version of each transaction, with its USD amount if `rates` is provided."""

    def __init__(self, warehouse: Warehouse, rates: ExchangeRates | None = None):
        self._warehouse = warehouse
        self._dataset = warehouse.transactions
        self._rates = rates
        self.table = UpsertTable(
            warehouse.spark,
            warehouse.path("merged/transactions"),
            f"{self._dataset.schema}, amount_in_usd double, {INGEST_DATE} date,"
            f" first_ingest_date date, {OTHER_FIELDS} string",
            key="transaction_id",
            order=VERSION_ORDER,
            least=["first_ingest_date"],
        )
        self.without_id = warehouse.table(
            "quarantine/transactions_without_id",
            f"{self._dataset.schema}, {OTHER_FIELDS} string, {INGEST_DATE} date",
        )

    def merge(self, source_df: DataFrame) -> None:
        """Upsert by transaction ID, keeping the latest version, and quarantine rows with no ID."""
        self._warehouse.admit(self._dataset)
        parsed_df = parse_columns(
            conform_to_schema(source_df, self._dataset), self._dataset
        )
        has_id = F.isnotnull("transaction_id")
        columns = [*self._dataset.columns, OTHER_FIELDS]
        run_concurrently(
            source_df.sparkSession,
            lambda: self._upsert(parsed_df.filter(has_id)),
            lambda: self.without_id.insert_missing(parsed_df.filter(~has_id), columns),
            lambda: _quarantine_malformed(self._warehouse, self._dataset, source_df),
        )

    def _upsert(self, df: DataFrame) -> None:
        if self._rates:
            df = self._rates.latest().convert(df)
        else:
            df = df.withColumn("amount_in_usd", F.lit(None).cast("double"))
        self.table.upsert(df.withColumn("first_ingest_date", F.col(INGEST_DATE)))


class ClickHistory:
    """Deduplicated click events, partitioned by event date."""

    def __init__(self, warehouse: Warehouse, name: str = "merged/clicks"):
        self._warehouse = warehouse
        self._dataset = warehouse.clickstream
        extra_schema = f"{OTHER_FIELDS} string, first_ingest_date date, batch_id bigint, click_date date"
        self.table = warehouse.table(
            name, f"{self._dataset.schema}, {extra_schema}", "click_date"
        )

    def merge(
        self, source_df: DataFrame, batch_id: int | None = None
    ) -> dict[date | None, int]:
        """Insert new clicks tagged with `batch_id` and return counts of all input clicks by date.

        Only those dates' partitions are read, and only partitions with new clicks get new files.
        Existing clicks keep their `first_ingest_date`, so merge deliveries oldest first.
        """
        self._warehouse.admit(self._dataset)
        _quarantine_malformed(self._warehouse, self._dataset, source_df)
        columns = [*self._dataset.columns, OTHER_FIELDS]
        clicks_df = parse_columns(
            conform_to_schema(source_df, self._dataset), self._dataset
        ).select(
            *columns,
            F.col(INGEST_DATE).alias("first_ingest_date"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            utc_date(F.col("click_time")).alias("click_date"),
        )
        return self.table.insert_missing(clicks_df, columns)


def merge_in_batches(
    merge_fn: Callable[[DataFrame], object],
    inbox: DeliverySource,
    dataset: Dataset,
    max_batches: int,
) -> None:
    """Merge all deliveries in `inbox`, oldest first, in up to `max_batches` batches of dates."""
    for days in batch_dates(inbox.dates(dataset), max_batches):
        merge_fn(inbox.delivered(dataset, days))


def batch_dates(days: Sequence[date], max_batches: int) -> Iterator[tuple[date, ...]]:
    return itertools.batched(days, max(math.ceil(len(days) / max_batches), 1))


def _quarantine_malformed(
    warehouse: Warehouse, dataset: Dataset, source_df: DataFrame
) -> None:
    if MALFORMED in source_df.columns:
        table = warehouse.unfit_records(f"merged_{dataset.name}")
        counts = table.insert_missing(
            unfit_records(source_df), ["file", "record_no", "fields"]
        )
        for day, count in sorted(counts.items()):
            log.warning(
                "%s of %s: %d unfit record(s) in %s",
                dataset.name,
                day,
                count,
                table.path,
            )
