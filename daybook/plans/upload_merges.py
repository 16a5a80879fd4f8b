"""Upserts of uploaded transaction files by ID, with a record-level audit trail."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE, OTHER_FIELDS, TRANSACTIONS
from daybook.frames import run_concurrently
from daybook.functions.values import non_missing_to_json
from daybook.operators.cleaning import VERSION_ORDER, parse_columns
from daybook.operators.joins import lookup_join
from daybook.plans.uploads import UPLOADED_TRANSACTIONS
from daybook.scratch import materialize
from daybook.sinks.versioned_table import UpsertTable
from daybook.sinks.warehouse import Warehouse
from daybook.sources.deliveries import OVERLONG
from daybook.sources.uploads import explode_records, with_header

log = logging.getLogger(__name__)

NO_ID = "no_id"

_RECORD_KEY = ["file_id", "record_no"]
_RAW_SCHEMA = (
    "file_id bigint, record_no bigint, names array<string>, fields array<string>"
)


class UploadedTransactions:
    """Tables of raw uploaded records, the latest record per ID, and quarantined records.

    IDs are strings. Merges are idempotent and independent of file order and batching.
    """

    def __init__(self, warehouse: Warehouse):
        name = UPLOADED_TRANSACTIONS.name
        date_ddl = f"{INGEST_DATE} date"
        self.raw = warehouse.table(f"raw/{name}", f"{_RAW_SCHEMA}, {date_ddl}")
        self.set_aside = warehouse.table(
            f"quarantine/merged_{name}", f"{_RAW_SCHEMA}, reason string, {date_ddl}"
        )
        self.current = UpsertTable(
            warehouse.spark,
            warehouse.path(f"merged/{name}"),
            f"{UPLOADED_TRANSACTIONS.schema}, {OTHER_FIELDS} string, {date_ddl},"
            " file_id bigint, record_no bigint",
            key="transaction_id",
            order=[*VERSION_ORDER, *_RECORD_KEY],
        )

    def merge(self, files: DataFrame) -> None:
        """Store the raw records, upsert well-formed ones with an ID, and quarantine the rest."""
        transaction_files = with_header(
            files.filter(F.col("dataset") == TRANSACTIONS.name)
        )
        columns = self.raw.read(days=[]).columns
        records = (
            explode_records(transaction_files).filter("record_no > 0").select(*columns)
        )
        reject_counts = {
            reason: F.count_if(F.col("reason") == reason)
            for reason in (OVERLONG, NO_ID)
        }
        parsed = materialize(_with_typed_columns(records), **reject_counts)
        rejected = parsed.rows.filter("reason IS NOT NULL").select(*columns, "reason")
        run_concurrently(
            files.sparkSession,
            lambda: self.raw.insert_missing(parsed.rows.select(*columns), _RECORD_KEY),
            lambda: self.set_aside.insert_missing(rejected, _RECORD_KEY),
            lambda: self.current.upsert(parsed.rows.filter("reason IS NULL")),
        )
        parsed.discard()
        for reason in reject_counts:
            if count := parsed.metrics[reason]:
                log.warning(
                    "%d %s record(s) are in %s", count, reason, self.set_aside.path
                )

    def ledger(self) -> DataFrame:
        """Return every stored record with its parsed values and merge outcome (`fate`).

        The outcome is `overlong` or `no_id` if quarantined, `current` for the latest version,
        `repeat` if it matches its ID's current record on all source columns, or else `superseded`.
        """
        columns = UPLOADED_TRANSACTIONS.columns
        record_key = F.struct(*_RECORD_KEY)
        content = F.struct(*columns[1:], OTHER_FIELDS)
        current = self.current.read().select(
            "transaction_id",
            record_key.alias("current_place"),
            content.alias("current_content"),
        )
        outcome = (
            F.when(F.isnotnull("reason"), F.col("reason"))
            .when(record_key == F.col("current_place"), "current")
            .when(content == F.col("current_content"), "repeat")
            .otherwise("superseded")
        )
        joined = lookup_join(
            _with_typed_columns(self.raw.read()), current, ["transaction_id"]
        )
        return joined.select(*_RECORD_KEY, *columns, outcome.alias("fate"))


def _with_typed_columns(records: DataFrame) -> DataFrame:
    """Add the typed columns (null for overlong records) and the quarantine `reason`, if any."""
    header = F.col("names")
    columns = UPLOADED_TRANSACTIONS.columns
    is_well_formed = F.size("fields") <= F.size(header)
    raw_values = {
        name: F.when(
            is_well_formed,
            F.get("fields", F.array_position(header, name).cast("int") - 1),
        )
        for name in columns
    }
    raw_values[OTHER_FIELDS] = F.when(
        is_well_formed, non_missing_to_json(header, F.col("fields"), but=columns)
    )
    reason = F.when(~is_well_formed, OVERLONG).when(F.isnull("transaction_id"), NO_ID)
    parsed = parse_columns(records.withColumns(raw_values), UPLOADED_TRANSACTIONS)
    return parsed.withColumn("reason", reason)
