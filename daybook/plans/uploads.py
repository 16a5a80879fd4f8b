"""Loading and validation of CSV files uploaded by affiliated shops."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import CLICKSTREAM, DATASETS, INGEST_DATE, TRANSACTIONS
from daybook.frames import cached, run_concurrently
from daybook.functions.names import is_working
from daybook.operators.cleaning import (
    COPY_COUNT,
    deduplicate_with_counts,
    parse_columns,
)
from daybook.operators.joins import join_with_known_size
from daybook.plans.loads import MISSING_INPUT, VALIDATION, LoadResult, load, task_name
from daybook.quality.tallies import format_finding, collect_delivery_metrics
from daybook.quality.uploads import get_input_states, find_ragged_records
from daybook.quality.validation import COUNT_NAMES, ValidationRules
from daybook.rates.book import ExchangeRates
from daybook.scratch import materialize
from daybook.sinks.logs import FAIL, PASS, LogEntry
from daybook.sinks.warehouse import Warehouse
from daybook.sources.deliveries import OVERLONG, is_malformed, unfit_records
from daybook.sources.uploads import file_label, read_uploads, with_header

log = logging.getLogger(__name__)

# Shops assign their own IDs, which may be non-numeric, so their rows are stored and logged
# separately from the daily deliveries.
UPLOADED_DATASETS = {
    name: replace(dataset.as_text("bigint"), name=f"uploaded_{name}")
    for name, dataset in DATASETS.items()
}
UPLOADED_CLICKSTREAM = UPLOADED_DATASETS[CLICKSTREAM.name]
UPLOADED_TRANSACTIONS = UPLOADED_DATASETS[TRANSACTIONS.name]
# Rows from files that were validated individually.
VALIDATED_TRANSACTIONS = replace(
    UPLOADED_TRANSACTIONS,
    name="checked_transactions",
    types={"file_id": "bigint", **UPLOADED_TRANSACTIONS.types},
)


def load_uploaded_clicks(warehouse: Warehouse, files: DataFrame) -> list[LoadResult]:
    """Load each date's clickstream files as one delivery, even if their headers differ."""
    return load(warehouse, UPLOADED_CLICKSTREAM, read_uploads(files, CLICKSTREAM))


def load_uploaded_transactions(
    warehouse: Warehouse, files: DataFrame, rates: ExchangeRates
) -> list[LoadResult]:
    """Load each date's transaction files as one delivery, converting to USD where possible."""
    _warn_unconverted_files(warehouse, files)
    return load(
        warehouse, UPLOADED_TRANSACTIONS, read_uploads(files, TRANSACTIONS), rates
    )


def load_valid_files(
    warehouse: Warehouse,
    files: DataFrame,
    rates: ExchangeRates,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Validate each transaction file on its available columns and publish those that pass.

    A file fails if it has no records, an overlong record or a rule violation. Each date's files
    overwrite its partition. Returns per-file counts and `status`; skipped rules have null counts.
    """
    dataset = VALIDATED_TRANSACTIONS
    _warn_unconverted_files(warehouse, files)
    records = parse_columns(read_uploads(files, TRANSACTIONS, per_file=True), dataset)
    with cached(rates.convert(deduplicate_with_counts(records))) as cleaned:
        results = materialize(_validate_files(files, cleaned, rules))
        daily_counts = (
            results.rows.groupBy(INGEST_DATE).sum("rows_out", "n_overlong").collect()
        )
        valid_file_ids = results.rows.filter(F.col("status") == PASS).select("file_id")
        output_df = cleaned.drop(*filter(is_working, cleaned.columns))
        output_df = join_with_known_size(
            output_df, valid_file_ids, ["file_id"], "left_semi", results.n_bytes
        )
        warehouse.admit(dataset)
        target = warehouse.loaded(dataset)
        quarantine = warehouse.unfit_records(dataset.name)
        run_concurrently(
            warehouse.spark,
            lambda: target.replace_counted_days(
                output_df, {day: n for day, n, _ in daily_counts}
            ),
            lambda: quarantine.replace_counted_days(
                unfit_records(cleaned), {day: n for day, _, n in daily_counts}
            ),
        )
    _log_file_results(
        warehouse, results.rows.withColumn("run_date", F.col(INGEST_DATE))
    )
    return results.rows


def quarantine_ragged(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Quarantine overlong records with all their fields and return all ragged records."""
    ragged = materialize(find_ragged_records(files)).rows
    overlong = ragged.filter(F.col("n_fields") > F.col("n_expected")).select(
        file_label().alias("file"),
        "record_no",
        "fields",
        F.lit(OVERLONG).alias("reason"),
        F.lit(1).cast("bigint").alias("n_copies"),
        INGEST_DATE,
    )
    warehouse.unfit_records("uploads").replace_days(overlong)
    return ragged


def check_inputs(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Log a failed run for every missing or empty input, and return the state of all inputs."""
    states = materialize(get_input_states(files)).rows
    missing_or_empty = sorted(
        states.filter(F.col("input_state") != "present").collect()
    )
    for row in missing_or_empty:
        log.warning(
            "%s of %s: the input is %s", row.dataset, row[INGEST_DATE], row.input_state
        )
    now = datetime.now(UTC)
    warehouse.run_log.append(
        [
            LogEntry(
                UPLOADED_DATASETS[row.dataset].name, 0, 0, FAIL, now, row[INGEST_DATE]
            )
            for row in missing_or_empty
        ]
    )
    return states


def _transaction_headers(files: DataFrame) -> DataFrame:
    return with_header(files.filter(F.col("dataset") == TRANSACTIONS.name))


def _header_has_column(name: str) -> Column:
    return F.array_contains("names", name).eqNullSafe(True)


def _warn_unconverted_files(warehouse: Warehouse, files: DataFrame) -> None:
    table = warehouse.findings("uploaded_files")
    finding = "unconverted_file"
    skipped_file = F.when(
        F.isnotnull("names")
        & ~(_header_has_column("amount") & _header_has_column("currency")),
        file_label(),
    )
    metrics_by_date = collect_delivery_metrics(
        _transaction_headers(files), {}, {finding: skipped_file}, table
    )
    for day, metrics in metrics_by_date.items():
        if metrics[finding].n:
            details = f"{format_finding(metrics[finding])}, listed in {table.path}"
            log.warning("files of %s lack an amount or a currency: %s", day, details)


def _validate_files(
    files: DataFrame, cleaned: DataFrame, rules: ValidationRules
) -> DataFrame:
    is_well_formed = ~is_malformed(cleaned)
    violations = rules.breaches(cleaned)
    counts = cleaned.groupBy("file_id").agg(
        F.sum(COPY_COUNT).alias("rows_in"),
        F.count("*").alias("rows_out"),
        F.count_if(~is_well_formed).alias("n_overlong"),
        *(
            F.count_if(is_well_formed & violations[rule]).alias(name)
            for rule, name in COUNT_NAMES.items()
        ),
    )
    headers = _transaction_headers(files).select("file_id", INGEST_DATE, "names")
    is_valid = (F.col("rows_in") > 0) & (
        F.greatest("n_overlong", *COUNT_NAMES.values()) == 0
    )
    result_columns = {
        "status": F.when(is_valid, PASS).otherwise(FAIL),
        "rows_out": F.when(is_valid, F.col("rows_out")).otherwise(0),
        "n_non_positive": F.when(_header_has_column("amount"), F.col("n_non_positive")),
        "n_invalid_currency": F.when(
            _header_has_column("currency"), F.col("n_invalid_currency")
        ),
    }
    return (
        headers.join(counts, "file_id", "left")
        .fillna(0)
        .withColumns(result_columns)
        .drop("names")
    )


def _log_file_results(warehouse: Warehouse, results: DataFrame) -> None:
    """Append an alert for every failing file and a run-log row for every file."""
    dataset_name = VALIDATED_TRANSACTIONS.name
    cause = F.when(F.col("rows_in") > 0, VALIDATION).otherwise(MISSING_INPUT)
    reason = F.format_string("%s, file %d", cause, "file_id")
    alert_columns = {"line_no": F.col("file_id"), "reason": reason}
    failures = results.filter(F.col("status") == FAIL).withColumns(alert_columns)
    warehouse.alert_log.append_failures(task_name(dataset_name), failures)
    entries = results.withColumns(
        {"dataset": F.lit(dataset_name), "logged_at": F.current_timestamp()}
    )
    warehouse.run_log.append_rows(
        entries.withColumnRenamed("status", "validation_status")
    )
