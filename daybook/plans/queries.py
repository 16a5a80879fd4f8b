"""Predefined jobs over a folder of raw tables. Each writes its output, then reads and returns it.

Output is written to the warehouse at `output`, or to a temporary, application-scoped warehouse.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics.revenue import aggregate_spending_by_user
from daybook.datasets import (
    CLICKSTREAM,
    DATASETS,
    INGEST_DATE,
    OTHER_FIELDS,
    TRANSACTIONS,
    Dataset,
)
from daybook.frames import (
    date_range,
    collect_distinct_dates,
    create_local_df,
    is_in_dates,
    run_concurrently,
    union_all,
)
from daybook.functions.times import utc_midnight
from daybook.operators.cleaning import build_transaction_history
from daybook.plans import daily, uploads
from daybook.plans.loads import load, load_good_rows
from daybook.plans.merges import (
    ClickHistory,
    CurrentTransactions,
    batch_dates,
    merge_in_batches,
)
from daybook.plans.upload_merges import UploadedTransactions
from daybook.quality.deliveries import count_load_rows
from daybook.quality.time_formats import with_inferred_timestamps
from daybook.quality.validation import ValidationRules
from daybook.rates.book import ExchangeRates
from daybook.sinks import exports
from daybook.sinks.logs import PASS
from daybook.sinks.warehouse import Warehouse
from daybook.sources.logs import parse_alerts, normalize_run_log
from daybook.sources.tables import RawTables


def rates_archive_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive one accepted rate document per day and return a summary of the archive."""
    warehouse = Warehouse(spark, output)
    daily.archive_rates(warehouse, RawTables(spark, folder).rates())
    return warehouse.rate_archive.summary()


def rate_responses_rejected(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rate responses with their rejection reasons."""
    rates = RawTables(spark, folder).rates()
    warehouse = Warehouse(spark, output)
    daily.quarantine_responses(warehouse, rates)
    is_recovered = is_in_dates("fetch_date", rates.snapshot_dates()).alias(
        "day_recovered"
    )
    return warehouse.rejected_responses.read().select(
        "response_id", "fetch_date", "reason", "error_type", is_recovered
    )


def transactions_load_from_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the rates, then load all transactions using only the archived rates."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    warehouse.rate_archive.write(tables.rates().snapshots())
    archived_rates = ExchangeRates(warehouse.rate_archive.responses())
    load(warehouse, TRANSACTIONS, tables.delivered(TRANSACTIONS), archived_rates)
    return warehouse.loaded(TRANSACTIONS).read()


def clickstream_guessed_times_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the clickstream, inferring nonstandard timestamp formats to avoid losing values."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    load(
        warehouse,
        CLICKSTREAM,
        with_inferred_timestamps(tables.delivered(CLICKSTREAM), CLICKSTREAM),
    )
    return warehouse.loaded(CLICKSTREAM).read()


def transactions_rerun_replace(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all transactions, then overwrite the date partitions that were resent."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    rates = tables.rates()
    for table_name in ("transactions_raw", "transactions_resent"):
        load(warehouse, TRANSACTIONS, tables.read(table_name), rates)
    return warehouse.loaded(TRANSACTIONS).read()


def failed_days_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid deliveries, then valid resent deliveries, and report the outcome per date."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    rates = tables.rates()
    first_statuses, resent_statuses = (
        {
            r.run_date: r.status
            for r in load(warehouse, TRANSACTIONS, df, rates, ValidationRules())
        }
        for df in map(tables.read, ("transactions_raw", "transactions_resent"))
    )
    attempts = create_local_df(
        spark,
        [
            (day, first_statuses.get(day), resent_statuses.get(day))
            for day in sorted(first_statuses | resent_statuses)
        ],
        f"{INGEST_DATE} date, first_status string, resent_status string",
    )
    stored_counts = warehouse.loaded(TRANSACTIONS).read().groupBy(INGEST_DATE).count()
    source = F.when(F.col("resent_status") == PASS, "resent").when(
        F.col("first_status") == PASS, "first"
    )
    return attempts.join(stored_counts, INGEST_DATE, "left").select(
        *attempts.columns,
        source.alias("loaded_from"),
        F.coalesce("count", F.lit(0)).alias("rows_stored"),
    )


def transactions_quarantine_split(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each delivery's valid transactions and quarantine the invalid ones with reasons."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    load_good_rows(
        warehouse, TRANSACTIONS, tables.delivered(TRANSACTIONS), tables.rates()
    )
    loaded = (
        warehouse.loaded(TRANSACTIONS).read().withColumn("destination", F.lit("loaded"))
    )
    rejected = warehouse.rejected_rows(TRANSACTIONS).read()
    return union_all([loaded, rejected.withColumn("destination", F.lit("quarantine"))])


def processed_period_query(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Load all transactions, then sum spending per user over the partitions in a date range."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    table = warehouse.loaded(TRANSACTIONS)
    table.replace_days(tables.converted_transactions())
    return aggregate_spending_by_user(table.read(set(date_range(first_day, last_day))))


def clickstream_files_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load uploaded clickstream files with varying headers into one cleaned table."""
    warehouse = Warehouse(spark, output)
    uploads.load_uploaded_clicks(warehouse, RawTables(spark, folder).uploads())
    return warehouse.loaded(uploads.UPLOADED_CLICKSTREAM).read()


def transactions_files_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded transaction files, converting to USD where amount and currency exist."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    uploads.load_uploaded_transactions(warehouse, tables.uploads(), tables.rates())
    return warehouse.loaded(uploads.UPLOADED_TRANSACTIONS).read()


def uploads_validation_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each uploaded transaction file on its available columns and load those that pass."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)
    results = uploads.load_valid_files(warehouse, tables.uploads(), tables.rates())
    stored_counts = (
        warehouse.loaded(uploads.VALIDATED_TRANSACTIONS)
        .read()
        .groupBy("file_id")
        .count()
    )
    joined = results.drop(INGEST_DATE, "rows_out").join(
        stored_counts, "file_id", "left"
    )
    return joined.withColumn("rows_stored", F.zeroifnull("count")).drop("count")


def uploads_merge_ledger(
    spark: SparkSession, folder: str, output: str | None = None, n_steps: int = 3
) -> DataFrame:
    """Upsert uploaded transactions by string ID and return each record's merge outcome."""
    files = RawTables(spark, folder).uploads()
    transactions = UploadedTransactions(Warehouse(spark, output))
    for days in batch_dates(collect_distinct_dates(files, INGEST_DATE), n_steps):
        transactions.merge(files.filter(is_in_dates(INGEST_DATE, days)))
    return transactions.ledger()


def csv_ragged_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the uploaded records with too many or too few fields, and quarantine the former."""
    files = RawTables(spark, folder).uploads()
    return uploads.quarantine_ragged(Warehouse(spark, output), files).select(
        "file_id", "record_no", "n_fields", "n_expected", "outcome"
    )


def input_guards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the days on which an expected upload is missing or empty, and log them as failed."""
    files = RawTables(spark, folder).uploads()
    return uploads.check_inputs(Warehouse(spark, output), files)


def run_log_append(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Normalize and import the legacy run log, then append a row per new clickstream delivery."""
    tables = RawTables(spark, folder)
    run_log = Warehouse(spark, output).run_log
    logged_runs = (
        run_log.read()
        .filter(F.col("dataset") == CLICKSTREAM.name)
        .dropna(subset="run_date")
    )
    is_new = ~is_in_dates(INGEST_DATE, collect_distinct_dates(logged_runs, "run_date"))
    run_log.import_once(normalize_run_log(tables.read("run_log")), "run_log")
    counts = count_load_rows(tables.delivered(CLICKSTREAM).filter(is_new), CLICKSTREAM)
    run_log.append_rows(
        counts.withColumns(
            {
                "dataset": F.lit(CLICKSTREAM.name),
                "validation_status": F.lit(PASS),
                "logged_at": utc_midnight(F.col(INGEST_DATE)),
                "run_date": F.col(INGEST_DATE),
            }
        )
    )
    return run_log.read().drop("run_date")


def failure_alerts_append(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import the legacy alert log, append an alert per failed task, and return the new alerts."""
    tables = RawTables(spark, folder)
    alert_log = Warehouse(spark, output).alert_log
    alert_log.import_once(tables.read("alert_log"), "alert_log")
    alerts = daily.find_failures(
        tables, tables.rates(), daily.list_delivery_dates(tables)
    )
    segment = alert_log.append(alerts)
    new_lines = alert_log.read().filter(F.col("segment") == segment)
    return parse_alerts(new_lines, ["segment", "run_date"]).select(
        "run_date", "task", "message"
    )


def chunked_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    chunk_rows: int = exports.CHUNK_ROWS,
) -> DataFrame:
    """Write both raw datasets in fixed-size chunks and return the row count per chunk."""
    tables = RawTables(spark, folder)
    warehouse = Warehouse(spark, output)

    def export_dataset(dataset: Dataset) -> DataFrame:
        path = warehouse.path(f"chunks/{dataset.name}")
        chunks = exports.write_chunks(tables.raw(dataset), path, chunk_rows)
        dataset_name = F.lit(dataset.name).alias("dataset")
        return chunks.groupBy(dataset_name, "chunk_no").agg(
            F.count("*").alias("n_rows")
        )

    return union_all(
        run_concurrently(
            spark, *(partial(export_dataset, dataset) for dataset in DATASETS.values())
        )
    )


def processed_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned clickstream as CSV, and return the text of every written record."""
    path = Warehouse(spark, output).path(f"csv/{CLICKSTREAM.name}")
    return exports.write_daily_csv(
        RawTables(spark, folder).cleaned(CLICKSTREAM), path
    ).records()


def transactions_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned transactions with their USD amounts as CSV, and read them back."""
    path = Warehouse(spark, output).path(f"csv/{TRANSACTIONS.name}")
    return exports.write_daily_csv(
        RawTables(spark, folder).converted_transactions(), path
    ).read()


def transactions_upsert(
    spark: SparkSession, folder: str, output: str | None = None, n_steps: int = 3
) -> DataFrame:
    """Upsert the deliveries into a table holding the current version of each transaction."""
    tables = RawTables(spark, folder)
    current = CurrentTransactions(Warehouse(spark, output), tables.rates())
    merge_in_batches(current.merge, tables, TRANSACTIONS, n_steps)
    return current.table.read().drop(OTHER_FIELDS)


def clickstream_incremental_merge(
    spark: SparkSession, folder: str, output: str | None = None, n_steps: int = 3
) -> DataFrame:
    """Merge the deliveries into one click table partitioned by event date."""
    history = ClickHistory(Warehouse(spark, output))
    merge_in_batches(history.merge, RawTables(spark, folder), CLICKSTREAM, n_steps)
    return history.table.read().select(
        *CLICKSTREAM.columns, "click_date", "first_ingest_date"
    )


def transaction_version_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store every version of each transaction with its validity date range (SCD Type 2)."""
    versions = build_transaction_history(RawTables(spark, folder).values(TRANSACTIONS))
    schema = versions.schema.toNullable().toDDL()
    table = Warehouse(spark, output).versioned_table(
        "merged/transaction_versions", schema
    )
    table.commit(versions)
    return table.read()
