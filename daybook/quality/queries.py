"""Predefined data quality queries over a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import (
    ACCEPTED_CURRENCIES,
    CLICKSTREAM,
    INGEST_DATE,
    TRANSACTIONS,
    Dataset,
)
from daybook.quality import (
    deliveries,
    payments,
    profiles,
    runs,
    time_formats,
    uploads,
    validation,
)
from daybook.quality.validation import ValidationRules
from daybook.sinks.warehouse import Warehouse
from daybook.sources.logs import parse_alerts, normalize_run_log
from daybook.sources.tables import RawTables, union_dataset_reports


def validation_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    accepted: Sequence[str] = ACCEPTED_CURRENCIES,
) -> DataFrame:
    """Report violation counts per rule and the validation status of each transaction delivery."""
    converted = RawTables(spark, folder).converted_transactions()
    findings_table = Warehouse(spark, output).findings("validation")
    return validation.build_validation_report(
        converted, findings_table, ValidationRules(accepted)
    )


def lenient_validation_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a validation report requiring only key fields and any three-letter currency code."""
    cleaned = RawTables(spark, folder).cleaned(TRANSACTIONS)
    findings_table = Warehouse(spark, output).findings("lenient_validation")
    return validation.build_validation_report(
        cleaned, findings_table, validation.LENIENT_RULES
    )


def validation_status_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned transaction with its delivery's validation status."""
    return validation.with_validation_status(
        RawTables(spark, folder).converted_transactions()
    )


def null_bearing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that contain nulls in each cleaned and converted delivery."""
    return validation.count_required_nulls(
        RawTables(spark, folder).converted_transactions()
    )


def non_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned transactions with a zero or negative amount."""
    return validation.find_non_positive_rows(
        RawTables(spark, folder).cleaned(TRANSACTIONS)
    )


def invalid_currency_values(
    spark: SparkSession, folder: str, accepted: Sequence[str] = ACCEPTED_CURRENCIES
) -> DataFrame:
    """List each delivery's currencies that are not in `accepted`, in their original spelling."""
    cleaned = RawTables(spark, folder).cleaned(TRANSACTIONS)
    return validation.find_invalid_currencies(cleaned, ValidationRules(accepted))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned transactions with a null ID, amount or currency."""
    return validation.find_rows_with_nulls(
        RawTables(spark, folder).cleaned(TRANSACTIONS)
    )


def currency_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned transactions whose currency is not a three-letter code."""
    return validation.find_malformed_currency_rows(
        RawTables(spark, folder).cleaned(TRANSACTIONS)
    )


def repeated_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely double charges, which survive deduplication because their IDs differ."""
    return payments.double_charges(RawTables(spark, folder).current_transactions())


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts that are implausibly large for their currency."""
    return payments.find_amount_outliers(
        RawTables(spark, folder).current_transactions()
    )


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Find confirmed orders with no payment within 30 minutes, a sign of missing transactions."""
    tables = RawTables(spark, folder)
    return payments.find_unpaid_orders(tables.clicks(), tables.current_transactions())


def dataset_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile both datasets before cleaning: row count, nulls per column and duplicate rows."""
    return _report_per_dataset(spark, folder, profiles.explore)


def missing_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each null placeholder in each raw column."""
    tables = RawTables(spark, folder)
    return union_dataset_reports(
        lambda dataset: profiles.count_null_placeholders(tables.raw(dataset))
    )


def duplicate_click_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate clicks, within a day or across days."""
    return profiles.find_duplicate_rows(RawTables(spark, folder).values(CLICKSTREAM))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of each column in each delivery."""
    return _report_per_dataset(spark, folder, profiles.column_cardinalities)


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile input and output row counts per delivery, accounting for every dropped row."""
    return _report_per_dataset(spark, folder, deliveries.reconcile)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag in days between event time and ingestion for each delivery."""
    return _report_per_dataset(spark, folder, deliveries.arrival_lags)


def replayed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each delivery is replayed from earlier ones, by source delivery."""
    return _report_per_dataset(spark, folder, deliveries.replays)


def delivery_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag deliveries that are missing, or much smaller or larger than the previous week's."""
    tables = RawTables(spark, folder)
    counts = union_dataset_reports(
        lambda dataset: deliveries.count_delivered_rows(tables.raw(dataset))
    )
    return deliveries.flag_volume_anomalies(counts)


def resent_delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that resent deliveries would add and remove."""
    tables = RawTables(spark, folder)
    resent = tables.read("transactions_resent")
    return deliveries.diff_resent_deliveries(
        tables.delivered(TRANSACTIONS), resent, TRANSACTIONS
    )


def time_text_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """List timestamp strings that fail standard parsing, recovering those in a known format."""
    return _report_per_dataset(spark, folder, time_formats.recover_times)


def time_format_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered timestamp to UTC, inferring formats per delivery."""

    def select_time_text(df: DataFrame, dataset: Dataset) -> DataFrame:
        return df.select(INGEST_DATE, F.col(dataset.time_column).alias("time_text"))

    delivered = _report_per_dataset(spark, folder, select_time_text)
    return time_formats.guess_times(delivered, "time_text", ["dataset", INGEST_DATE])


def csv_header_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """List each uploaded file's header fields and their snake_case names."""
    return uploads.extract_header_fields(RawTables(spark, folder).read("csv_files"))


def csv_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the types and completeness of each day's uploaded columns to show schema drift."""
    return uploads.profile_schema(RawTables(spark, folder).uploads())


def file_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each uploaded file: inferred column types, null counts and duplicate rows."""
    return uploads.profile_uploads(RawTables(spark, folder).uploads())


def reuploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded files that are byte-for-byte duplicates of an earlier upload."""
    return uploads.find_duplicate_files(RawTables(spark, folder).read("csv_files"))


def run_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Report which days completed with both datasets passing, according to the run log."""
    return runs.summarize_daily_completion(
        normalize_run_log(RawTables(spark, folder).read("run_log"))
    )


def alert_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text alert log, including multi-line messages, into a table of task failures."""
    return parse_alerts(RawTables(spark, folder).read("alert_log"))


def _report_per_dataset(
    spark: SparkSession, folder: str, report: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    """Run `report` on each dataset's delivered rows and union the results."""
    tables = RawTables(spark, folder)
    return union_dataset_reports(
        lambda dataset: report(tables.delivered(dataset), dataset)
    )
