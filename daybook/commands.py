"""CLI subcommand handlers. Each returns True on success."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import catalog
from daybook.datasets import CLICKSTREAM, DATASETS, TRANSACTIONS
from daybook.frames import date_range, is_in_dates
from daybook.functions.names import is_working
from daybook.plans import daily, loads, merges
from daybook.quality import profiles, runs
from daybook.quality.inferred import profile_files
from daybook.quality.time_formats import with_inferred_timestamps
from daybook.quality.validation import LENIENT_RULES, ValidationRules
from daybook.rates.book import ExchangeRates
from daybook.sinks import compaction, exports
from daybook.sinks.rate_archive import RateArchive
from daybook.sinks.warehouse import Warehouse
from daybook.sources import logs
from daybook.sources.deliveries import CsvDeliverySource, read_raw_csv, read_delivery
from daybook.sources.responses import read_responses
from daybook.sources.tables import RawTables
from daybook.streaming.arrivals import read_file_stream


def run(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily pipeline: archive rates, load both datasets, and mark successful dates."""
    warehouse = _warehouse(spark, args)
    source = CsvDeliverySource(spark, args.inbox, args.guess_times)
    rates = _rates(warehouse, args)
    if args.no_validation:
        return not daily.run_sequentially(
            warehouse, source, rates, _get_requested_dates(args)
        ).dates_without_rates
    states = daily.run_with_validation(
        warehouse, source, rates, _get_requested_dates(args), _rules(args)
    )
    return all(state.state == daily.SUCCEEDED for state in states)


def load(spark: SparkSession, args: Namespace) -> bool:
    """Load a CSV file or directory as the delivery for a single date."""
    warehouse = _warehouse(spark, args)
    has_amounts = args.dataset == TRANSACTIONS.name
    dataset = warehouse.datasets[args.dataset]
    rates = _rates(warehouse, args) if has_amounts else None
    rules = _rules(args) if has_amounts and args.invalid != "load" else None

    def read_input(optimistic: bool) -> DataFrame:
        df = read_delivery(spark, args.input, dataset, args.date, optimistic)
        return (
            with_inferred_timestamps(df, dataset, strict=True)
            if args.guess_times
            else df
        )

    load_fn = (
        loads.load_good_rows if rules and args.invalid == "quarantine" else loads.load
    )
    load_fn = partial(
        load_fn, warehouse, dataset, rates=rates, rules=rules, expected=[args.date]
    )
    return not any(
        result.failure for result in loads.run_with_read_fallback(load_fn, read_input)
    )


def resume(spark: SparkSession, args: Namespace) -> bool:
    """Load deliveries that pass validation and are not yet marked as loaded in the run log."""
    warehouse = _warehouse(spark, args)
    source = CsvDeliverySource(spark, args.inbox, args.guess_times)
    rates = _rates(warehouse, args)
    if args.no_validation:
        return not any(
            r.failure for r in daily.load_pending(warehouse, source, rates, rules=None)
        )
    states = daily.resume_with_validation(warehouse, source, rates, _rules(args))
    return all(state.state == daily.SUCCEEDED for state in states)


def archive_rates(spark: SparkSession, args: Namespace) -> bool:
    """Archive one accepted rate document per day, and quarantine the rejected responses."""
    warehouse = Warehouse(spark, args.warehouse)
    return bool(daily.archive_rates(warehouse, _rates(warehouse, args)))


def merge(spark: SparkSession, args: Namespace) -> bool:
    """Merge deliveries into the click history or current transactions table."""
    warehouse = _warehouse(spark, args)
    source = CsvDeliverySource(spark, args.inbox, args.guess_times)
    raw_df = source.delivered(
        warehouse.datasets[args.dataset], _get_requested_dates(args)
    )
    if args.dataset == CLICKSTREAM.name:
        merges.ClickHistory(warehouse).merge(raw_df)
    else:
        merges.CurrentTransactions(warehouse, _rates(warehouse, args)).merge(raw_df)
    return True


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job that updates its output as files arrive, resuming from its checkpoint."""
    warehouse = _warehouse(spark, args)
    job = catalog.STREAMING_JOBS[args.job](warehouse, _rates(warehouse, args))
    streams = [
        read_file_stream(
            spark, f"{args.landing}/{dataset.name}", dataset, args.files_per_batch
        )
        for dataset in job.inputs
    ]
    job.start(*streams, every=args.every).awaitTermination()
    return True


def profile(spark: SparkSession, args: Namespace) -> bool:
    """Show the columns, nulls and duplicate rows of a CSV delivery before it is cleaned."""
    dataset = DATASETS[args.dataset].as_text("bigint")
    raw_df = read_delivery(spark, args.input, dataset, date.today())
    raw_df = raw_df.drop(*filter(is_working, raw_df.columns))
    profiles.explore(raw_df, dataset).show(len(raw_df.columns), truncate=False)
    return explore(spark, args)


def explore(spark: SparkSession, args: Namespace) -> bool:
    """Show the inferred types, nulls and duplicate rows of CSV files of any schema."""
    profile_df = profile_files(read_raw_csv(spark, args.input))
    print(*profile_df.columns, sep="\t")
    for row in profile_df.orderBy("file", "column_name").toLocalIterator():
        print(*row, sep="\t")
    return True


def compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact small files in the click history table."""
    history = merges.ClickHistory(Warehouse(spark, args.warehouse))
    compaction.compact(history.table, args.file_mb * 2**20)
    return True


def status(spark: SparkSession, args: Namespace) -> bool:
    """Show daily run status, and fail unless both datasets succeeded on every requested date."""
    dates = _get_requested_dates(args)
    summary_df = runs.summarize_daily_completion(
        Warehouse(spark, args.warehouse).run_log.read()
    )
    requested_df = summary_df.filter(is_in_dates("run_date", dates)).orderBy("run_date")
    requested_df.show(len(dates), truncate=False)
    return requested_df.filter(F.col("completed")).count() == len(dates)


def export(spark: SparkSession, args: Namespace) -> bool:
    """Export loaded data as CSV files with headers, one directory per date."""
    warehouse = Warehouse(spark, args.warehouse)
    table = warehouse.loaded(warehouse.datasets[args.dataset])
    exports.write_daily_csv(table.read_all_columns(_get_requested_dates(args)), args.to)
    return True


def import_logs(spark: SparkSession, args: Namespace) -> bool:
    """Import run and alert logs from text files, skipping files that were already imported."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.run_log:
        run_log_df = logs.read_run_log_csv(spark, args.run_log)
        warehouse.run_log.import_once(logs.normalize_run_log(run_log_df), args.run_log)
    if args.alerts:
        warehouse.alert_log.import_once(
            logs.read_numbered_lines(spark, args.alerts), args.alerts
        )
    return True


def export_logs(spark: SparkSession, args: Namespace) -> bool:
    """Export the run log as CSV and the alert log as text to new directories."""
    warehouse = Warehouse(spark, args.warehouse)
    exports.write_run_log_csv(warehouse.run_log, f"{args.to}/run_log")
    exports.write_alert_text(warehouse.alert_log, f"{args.to}/alerts")
    return True


def keep_raw(spark: SparkSession, args: Namespace) -> bool:
    """Copy uncleaned deliveries to the raw tables used by the built-in queries."""
    tables = RawTables(spark, args.tables)
    source = CsvDeliverySource(spark, args.inbox)
    for dataset in DATASETS.values():
        tables.keep(dataset, source.delivered(dataset, _get_requested_dates(args)))
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in query on a directory of raw tables, and show or save its result."""
    output_kwargs = (
        {"output": args.warehouse} if catalog.writes_tables(args.name) else {}
    )
    result_df = catalog.QUERIES[args.name](
        spark, args.tables, **output_kwargs, **args.options
    )
    if args.to:
        result_df.write.parquet(args.to)
    else:
        result_df.show(args.rows, truncate=60)
    return True


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.id_type, args.format)


def _get_requested_dates(args: Namespace) -> list[date]:
    return date_range(args.date, args.until or args.date)


def _rules(args: Namespace) -> ValidationRules:
    return LENIENT_RULES if args.lenient else ValidationRules(args.currencies)


def _rates(warehouse: Warehouse, args: Namespace) -> ExchangeRates:
    spark = warehouse.spark
    if args.responses:
        return ExchangeRates.following(partial(read_responses, spark, args.responses))
    archive = (
        RateArchive(spark, args.rate_archive)
        if args.rate_archive
        else warehouse.rate_archive
    )
    return ExchangeRates.following(archive.responses)
