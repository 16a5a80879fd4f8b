"""End-to-end daily runs for one or more dates. Dates share Spark jobs but remain independent."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from daybook.datasets import DATASETS, INGEST_DATE, TRANSACTIONS, Dataset
from daybook.filesystem import UnreadableFileError
from daybook.frames import (
    date_range,
    collect_distinct_dates,
    create_local_df,
    run_concurrently,
)
from daybook.operators.cleaning import parse_columns
from daybook.plans.loads import (
    MISSING_INPUT,
    VALIDATION,
    LoadResult,
    run_with_read_fallback,
    load,
    log_load_results,
    task_name,
)
from daybook.quality.validation import ValidationRules
from daybook.rates.book import ExchangeRates
from daybook.sinks.logs import FAIL, Alert
from daybook.sinks.warehouse import Warehouse
from daybook.sources.deliveries import DeliverySource, is_malformed

log = logging.getLogger(__name__)

FETCH_TASK = "fetch_currency_api"
FINAL_TASK = "finalize"
NO_RATES = "no rates"
SUCCEEDED = "success"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"
BYTES_PER_STEP = 64 * 2**30


class SequentialRun(NamedTuple):
    loads: list[LoadResult]
    dates_without_rates: list[date]


class TaskState(NamedTuple):
    run_date: date
    task: str
    state: str
    rows_written: int | None = None


def list_delivery_dates(inbox: DeliverySource) -> list[date]:
    """Return the sorted dates on which either dataset was delivered."""
    return sorted(
        {day for dataset in DATASETS.values() for day in inbox.dates(dataset)}
    )


def list_expected_dates(inbox: DeliverySource) -> list[date]:
    """Return every date from the first delivery to the last, since deliveries are due daily."""
    days = list_delivery_dates(inbox)
    return date_range(days[0], days[-1]) if days else []


def quarantine_responses(warehouse: Warehouse, rates: ExchangeRates) -> None:
    """Log and quarantine each rejected rate response with its body and rejection reason."""
    rejected_df = rates.rejected().withColumn(
        "fetch_month", F.trunc("fetch_date", "month")
    )
    n_rejected = 0
    for n_rejected, row in enumerate(rejected_df.toLocalIterator(), 1):
        log.warning(
            "rates of %s rejected (%s): %r", row.fetch_date, row.reason, row.body
        )
    if n_rejected:
        warehouse.rejected_responses.insert_missing(
            rejected_df, ["fetch_date", "response_id"]
        )


def archive_rates(warehouse: Warehouse, rates: ExchangeRates) -> list[date]:
    """Archive daily rate snapshots, quarantine rejected responses and return the snapshot dates."""
    days, _, _ = run_concurrently(
        warehouse.spark,
        rates.snapshot_dates,
        lambda: warehouse.rate_archive.write(rates.snapshots()),
        lambda: quarantine_responses(warehouse, rates),
    )
    return days


def run_sequentially(
    warehouse: Warehouse,
    inbox: DeliverySource,
    rates: ExchangeRates,
    run_dates: Collection[date],
) -> SequentialRun:
    """Archive the rates, then load the clickstream, then the transactions, without validation.

    Nothing is loaded for a date that has no accepted rate response of its own.
    """
    rates, ready_dates, dates_without_rates = _ingest_rates(warehouse, rates, run_dates)
    results = [
        result
        for dataset in warehouse.datasets.values()
        for result in _load_dates(warehouse, inbox, dataset, rates, ready_dates)
    ]
    return SequentialRun(results, dates_without_rates)


def run_with_validation(
    warehouse: Warehouse,
    inbox: DeliverySource,
    rates: ExchangeRates,
    run_dates: Collection[date],
    rules: ValidationRules = ValidationRules(),
    completed_loads: Collection[LoadResult] = (),
) -> list[TaskState]:
    """Archive the rates, run both loads concurrently, and mark fully successful dates complete.

    Transactions are published only if they pass `rules`. Each failed task raises one alert and
    removes any existing completion marker for its date. Loads in `completed_loads` are skipped.
    """
    rates, ready_dates, dates_without_rates = _ingest_rates(warehouse, rates, run_dates)
    warehouse.alert_log.append(
        [Alert(day, FETCH_TASK, NO_RATES) for day in dates_without_rates]
    )

    def load_dataset(dataset: Dataset) -> dict[date, LoadResult]:
        previous_results = {
            result.run_date: result
            for result in completed_loads
            if result.dataset == dataset.name
        }
        days = [day for day in ready_dates if day not in previous_results]
        results = _load_isolating_failures(
            warehouse, inbox, dataset, rates, days, rules
        )
        return previous_results | {result.run_date: result for result in results}

    spark = warehouse.spark
    results = run_concurrently(
        spark,
        *(partial(load_dataset, dataset) for dataset in warehouse.datasets.values()),
    )
    loads = dict(zip(DATASETS, results, strict=True))
    states = [
        state
        for day in sorted(run_dates)
        for state in _build_task_states(day, day in ready_dates, loads)
    ]
    now = datetime.now(UTC)
    warehouse.task_states.append(states, now)
    marker_counts = {
        s.run_date: int(s.state == SUCCEEDED) for s in states if s.task == FINAL_TASK
    }
    markers_df = create_local_df(
        spark, [(now, day) for day in marker_counts], warehouse.completions.schema
    )
    warehouse.completions.replace_counted_days(markers_df, marker_counts)
    return states


def resume_with_validation(
    warehouse: Warehouse,
    inbox: DeliverySource,
    rates: ExchangeRates,
    rules: ValidationRules = ValidationRules(),
    bytes_per_step: int = BYTES_PER_STEP,
) -> list[TaskState]:
    """Call `run_with_validation` for every delivery date that has no completion marker.

    Loads recorded as complete in the run log are skipped. Rejected deliveries are revalidated, so
    they stay rejected until they are fixed.
    """
    completed_dates = collect_distinct_dates(warehouse.completions.read(), "run_date")
    sizes = Counter()
    for dataset in warehouse.datasets.values():
        sizes.update(inbox.sizes(dataset))
    pending_sizes = {day: sizes[day] for day in sorted(sizes.keys() - completed_dates)}
    completed_loads = _get_published_loads(warehouse)
    return [
        state
        for days in _steps(pending_sizes, bytes_per_step)
        for state in run_with_validation(
            warehouse, inbox, rates, days, rules, completed_loads
        )
    ]


def find_failures(
    inbox: DeliverySource,
    rates: ExchangeRates,
    run_dates: Collection[date],
    rules: ValidationRules = ValidationRules(),
) -> list[Alert]:
    """Return the alerts that `run_with_validation` would raise, without loading anything."""
    dates_with_rates = set(rates.snapshot_dates())
    converted_df = rates.convert(
        parse_columns(inbox.delivered(TRANSACTIONS, run_dates), TRANSACTIONS)
    )
    is_invalid = rules.any_breach(converted_df) | is_malformed(converted_df)
    invalid_by_date = dict(
        converted_df.groupBy(INGEST_DATE).agg(F.bool_or(is_invalid)).collect()
    )
    alerts = []
    for day in sorted(run_dates):
        if day not in dates_with_rates:
            alerts.append(Alert(day, FETCH_TASK, NO_RATES))
        elif invalid_by_date.get(day, True):
            reason = VALIDATION if day in invalid_by_date else MISSING_INPUT
            alerts.append(Alert(day, task_name(TRANSACTIONS.name), reason))
    return alerts


def load_pending(
    warehouse: Warehouse,
    inbox: DeliverySource,
    rates: ExchangeRates,
    rules: ValidationRules | None = ValidationRules(),
    bytes_per_step: int = BYTES_PER_STEP,
) -> list[LoadResult]:
    """Load every delivery not recorded as loaded in the run log. Rerun after an interruption.

    Transactions must pass `rules`, so a rejected delivery stays rejected until it is fixed. Whole
    days are loaded in batches of up to `bytes_per_step`, limiting the work lost to an interruption.

    The run log entry is written last and is the only checkpoint. A delivery interrupted before
    that point is reloaded, overwriting any partial output in its partition.
    """
    loaded_keys = {
        (result.dataset, result.run_date) for result in _get_published_loads(warehouse)
    }
    results = []
    for dataset in warehouse.datasets.values():
        pending_sizes = {
            d: n
            for d, n in inbox.sizes(dataset).items()
            if (dataset.name, d) not in loaded_keys
        }
        for days in _steps(pending_sizes, bytes_per_step):
            results += _load_dates(warehouse, inbox, dataset, rates, days, rules)
    return results


def _get_published_loads(warehouse: Warehouse) -> list[LoadResult]:
    """Return the results for deliveries whose latest run log entry shows they were published."""
    latest_outcome = F.max_by(
        F.struct("rows_in", "rows_out", "validation_status"), "logged_at"
    )
    latest_entries = (
        warehouse.run_log.read()
        .groupBy("dataset", "run_date")
        .agg(latest_outcome)
        .collect()
    )
    return [
        LoadResult(name, day, *outcome)
        for name, day, outcome in latest_entries
        if day and outcome[-1] != FAIL
    ]


def _steps(sizes: Mapping[date, int], bytes_per_step: int) -> Iterator[list[date]]:
    days, n_bytes = [], 0
    for day, size in sizes.items():
        if days and n_bytes + size > bytes_per_step:
            yield days
            days, n_bytes = [], 0
        days.append(day)
        n_bytes += size
    if days:
        yield days


def _ingest_rates(
    warehouse: Warehouse, rates: ExchangeRates, run_dates: Collection[date]
) -> tuple[ExchangeRates, list[date], list[date]]:
    """Archive rates fetched on `run_dates`; return them and the dates with and without rates."""
    run_rates = rates.fetched_on(run_dates)
    ready_dates = archive_rates(warehouse, run_rates)
    dates_without_rates = sorted(set(run_dates) - set(ready_dates))
    for day in dates_without_rates:
        log.error("no accepted rates on %s: nothing is loaded for that day", day)
    return run_rates, ready_dates, dates_without_rates


def _load_dates(
    warehouse: Warehouse,
    inbox: DeliverySource,
    dataset: Dataset,
    rates: ExchangeRates,
    days: Collection[date],
    rules: ValidationRules | None = None,
) -> list[LoadResult]:
    """Load a dataset for the given days.

    Rates and rules apply only to transactions. Missing input is a failure only when rules apply.
    """
    rates, rules = (rates, rules) if dataset.name == TRANSACTIONS.name else (None, None)
    load_fn = partial(load, warehouse, dataset, rates=rates, rules=rules, expected=days)
    results = run_with_read_fallback(load_fn, partial(inbox.delivered, dataset, days))
    return [result for result in results if rules or result.failure != MISSING_INPUT]


def _load_isolating_failures(
    warehouse: Warehouse,
    inbox: DeliverySource,
    dataset: Dataset,
    rates: ExchangeRates,
    days: list[date],
    rules: ValidationRules | None,
) -> list[LoadResult]:
    """Load the days as one batch. If a file is unreadable, bisect to isolate the failing day."""
    if not days:
        return []
    try:
        return _load_dates(warehouse, inbox, dataset, rates, days, rules)
    except Exception as error:
        log.exception(
            "loading %s from %s to %s failed", dataset.name, days[0], days[-1]
        )
        failure = f"{type(error).__name__}: {error}".splitlines()[0]
        is_file_error = isinstance(
            error, UnreadableFileError
        ) or "[FAILED_READ_FILE" in str(error)
    if len(days) == 1 or not is_file_error:
        return log_load_results(
            warehouse, [LoadResult(dataset.name, d, 0, 0, FAIL, failure) for d in days]
        )
    return [
        result
        for half in (days[: len(days) // 2], days[len(days) // 2 :])
        for result in _load_isolating_failures(
            warehouse, inbox, dataset, rates, half, rules
        )
    ]


def _build_task_states(
    day: date, has_rates: bool, loads: dict[str, dict[date, LoadResult]]
) -> list[TaskState]:
    states = [TaskState(day, FETCH_TASK, SUCCEEDED if has_rates else FAILED)]
    for dataset, results in loads.items():
        task = task_name(dataset)
        result = results.get(day)
        if not has_rates:
            states.append(TaskState(day, task, UPSTREAM_FAILED))
        elif result and result.failure:
            states.append(TaskState(day, task, FAILED))
        else:
            states.append(
                TaskState(day, task, SUCCEEDED, result.rows_out if result else 0)
            )
    all_succeeded = all(state.state == SUCCEEDED for state in states)
    return [
        *states,
        TaskState(day, FINAL_TASK, SUCCEEDED if all_succeeded else UPSTREAM_FAILED),
    ]
