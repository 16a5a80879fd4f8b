"""Warehouse storage layout for all job outputs."""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import Column, SparkSession

from daybook.datasets import CLICKSTREAM, DATASETS, INGEST_DATE, TRANSACTIONS, Dataset
from daybook.filesystem import FileSystem
from daybook.scratch import create_scratch_folder
from daybook.sinks.csv_table import CsvDatePartitionedTable
from daybook.sinks.day_table import DatePartitionedTable
from daybook.sinks.logs import AlertLog, RunLog, TaskLog
from daybook.sinks.rate_archive import RateArchive
from daybook.sinks.versioned_table import VersionedTable
from daybook.sources.deliveries import MALFORMED_SCHEMA
from daybook.sources.responses import RESPONSES_SCHEMA

FILE_FORMATS = {"parquet": DatePartitionedTable, "csv": CsvDatePartitionedTable}

_CONVENTIONS_PATH = "metadata/conventions.json"
_DEFAULT_CONVENTIONS = {"id_type": "bigint", "file_format": "parquet"}
_conventions_lock = threading.Lock()


class MixedConventions(ValueError):
    """Raised when mixing ID types or file formats would make a warehouse unreadable."""


class Warehouse:
    """The tables stored under `root`. Without a root, they are deleted at application exit.

    `id_type` is `bigint` or `string`; `file_format` is the format of the processed tables. The
    first write persists both, and later instances use the persisted values by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        id_type: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark).path
        self._files = FileSystem(spark, self.root)
        requested = {"id_type": id_type, "file_format": file_format}
        defaults = self._recorded() or _DEFAULT_CONVENTIONS
        self._conventions = {
            name: requested[name] or defaults[name] for name in requested
        }
        self._is_recorded()
        use_string_ids = self._conventions["id_type"] == "string"
        self.datasets = {
            n: d.as_text("bigint") if use_string_ids else d for n, d in DATASETS.items()
        }
        self.clickstream = self.datasets[CLICKSTREAM.name]
        self.transactions = self.datasets[TRANSACTIONS.name]
        self.run_log = RunLog(spark, self.path("metadata/run_log"))
        self.alert_log = AlertLog(spark, self.path("metadata/alerts"))
        self.task_states = TaskLog(spark, self.path("metadata/task_states"))
        self.rate_archive = RateArchive(spark, self.path("raw/rates"))
        self.completions = self.table(
            "metadata/completed", "completed_at timestamp, run_date date", "run_date"
        )
        self.rejected_responses = self.table(
            "quarantine/rate_responses",
            f"{RESPONSES_SCHEMA}, reason string, error_type string, fetch_month date",
            "fetch_month",
        )

    def check(self, dataset: Dataset) -> None:
        """Raise if the dataset's ID type doesn't match the warehouse's."""
        if dataset.name in DATASETS and dataset.id_type != self._conventions["id_type"]:
            raise MixedConventions(
                f"{self.root} doesn't take ids of type {dataset.id_type}"
            )

    def admit(self, dataset: Dataset) -> None:
        """Validate a dataset before writing it, and persist the conventions on the first write."""
        self.check(dataset)
        with _conventions_lock:
            if not self._is_recorded():
                staging_path = self.path(f"metadata/_{uuid.uuid4().hex}")
                self._files.create_text(staging_path, json.dumps(self._conventions))
                self._files.rename(staging_path, self.path(_CONVENTIONS_PATH))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str, day_column: str = INGEST_DATE
    ) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(name), schema, day_column)

    def versioned_table(
        self, name: str, schema: str, part: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema, part)

    def loaded(self, dataset: Dataset, validated: bool = False) -> DatePartitionedTable:
        """Return a dataset's processed table; `validated` adds the `validation_status` column."""
        status_fields = ["validation_status string"] if validated else []
        table_class = FILE_FORMATS[self._conventions["file_format"]]
        schema = _loaded_schema(dataset, *status_fields)
        return table_class(self.spark, self.path(f"processed/{dataset.name}"), schema)

    def rejected_rows(self, dataset: Dataset) -> DatePartitionedTable:
        """Return the quarantine table for cleaned rows that fail a validation rule."""
        schema = _loaded_schema(dataset, "reasons string")
        return self.table(f"quarantine/{dataset.name}_rejected", schema)

    def unfit_records(self, name: str) -> DatePartitionedTable:
        """Return the quarantine table for malformed CSV records (extra fields or wrong ID type)."""
        return self.table(f"quarantine/{name}_unfit", MALFORMED_SCHEMA)

    def findings(self, name: str) -> DatePartitionedTable:
        """Return the table of all values a job warned about, such as currencies without a rate."""
        schema = f"finding string, value string, n_rows bigint, {INGEST_DATE} date"
        return self.table(f"metadata/findings/{name}", schema)

    def _recorded(self) -> dict[str, str] | None:
        path = self.path(_CONVENTIONS_PATH)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def _is_recorded(self) -> bool:
        """Return whether conventions are persisted, raising if they differ from this instance's."""
        persisted = self._recorded()
        if persisted not in (None, self._conventions):
            raise MixedConventions(
                f"{self.root} has {persisted}, not {self._conventions}"
            )
        return persisted is not None


def _loaded_schema(dataset: Dataset, *extra_fields: str) -> str:
    usd_fields = ["amount_in_usd double"] if "amount" in dataset.types else []
    return ", ".join(
        [dataset.schema, *usd_fields, *extra_fields, f"{INGEST_DATE} date"]
    )
