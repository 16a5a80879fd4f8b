"""Streaming jobs that write row-level data to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.datasets import OTHER_FIELDS, Dataset
from daybook.operators.cleaning import parse_columns
from daybook.plans.merges import CurrentTransactions
from daybook.rates.book import ExchangeRates
from daybook.sinks.warehouse import Warehouse
from daybook.streaming.arrivals import StreamingJob


class StreamingLoad(StreamingJob):
    """Loads rows deduplicated per `ingest_date`, converting to USD if `rates` is provided."""

    def __init__(
        self, warehouse: Warehouse, dataset: Dataset, rates: ExchangeRates | None = None
    ):
        super().__init__(warehouse, f"load_{dataset.name}", dataset)
        self._dataset = dataset
        self._rates = rates
        self._table = warehouse.loaded(dataset)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.admit(self._dataset)
        parsed_df = parse_columns(batch_df, self._dataset)
        converted_df = (
            self._rates.latest().convert(parsed_df) if self._rates else parsed_df
        )
        self._table.insert_missing(converted_df, self._dataset.columns)

    def read(self) -> DataFrame:
        return self._table.read()


class StreamingUpsert(StreamingJob):
    """Upserts transactions, keeping the latest version of each."""

    def __init__(self, warehouse: Warehouse, rates: ExchangeRates | None = None):
        super().__init__(warehouse, "upsert_transactions", warehouse.transactions)
        self._current = CurrentTransactions(warehouse, rates)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.merge(batch_df)

    def read(self) -> DataFrame:
        return self._current.table.read().drop(OTHER_FIELDS)
