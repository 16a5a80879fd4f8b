"""Clean, convert, validate, publish and log any number of deliveries in one pass.

The input is parsed and shuffled once. The deduplicated rows are cached while a single aggregation
counts and validates every delivery, and are then written. The run log is written last, so it never
records an incomplete load as finished.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.frames import cached, run_concurrently
from daybook.functions.names import is_working
from daybook.operators.cleaning import (
    COPY_COUNT,
    deduplicate_with_counts,
    parse_columns,
)
from daybook.quality import validation
from daybook.quality.tallies import format_finding, collect_delivery_metrics
from daybook.quality.validation import ValidationRules
from daybook.rates.book import ExchangeRates
from daybook.sinks.logs import FAIL, PASS, SUCCESS, Alert, LogEntry
from daybook.sinks.warehouse import Warehouse
from daybook.sources.deliveries import (
    BAD_ID,
    OVERLONG,
    MALFORMED,
    IrregularFilesError,
    verify_optimistic_read,
    is_malformed,
    unfit_records,
)

log = logging.getLogger(__name__)

MISSING_INPUT = "missing input"
VALIDATION = "validation"
MISSING_RATE = "currency_without_rate"

_UNLISTED = "__unlisted"
_MALFORMED_REASONS = {
    OVERLONG: "more fields than their header",
    BAD_ID: "an id that isn't a whole number",
}


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one delivery. `rows_out` is the number of rows published."""

    dataset: str
    run_date: date
    rows_in: int
    rows_out: int
    status: str
    failure: str | None = None
    issues: Sequence[str] = ()


class DeliveriesRejectedError(Exception):
    """Raised for rejected deliveries, after the rest are published and all results are logged."""

    def __init__(self, results: Sequence[LoadResult]):
        self.results = results
        self.refused = [result for result in results if result.failure]
        super().__init__(
            ", ".join(f"{r.dataset} {r.run_date}: {r.failure}" for r in self.refused)
        )


def task_name(dataset: str) -> str:
    return f"process_{dataset}"


def load(
    warehouse: Warehouse,
    dataset: Dataset,
    delivered: DataFrame,
    rates: ExchangeRates | None = None,
    rules: ValidationRules | None = None,
    expected: Collection[date] = (),
) -> list[LoadResult]:
    """Deduplicate and publish each `ingest_date` in `delivered`, overwriting its partition.

    With `rates`, amounts are converted to USD. With `rules`, each delivery is validated first; if
    it fails, or is `expected` but missing, its partition is left unchanged and an alert is raised.
    Without rules, a missing delivery is reported only in a warning and in the results.
    """
    warehouse.check(dataset)
    with cached(_clean_deliveries(delivered, dataset, rates)) as cached_df:
        cleaned_df = verify_optimistic_read(cached_df)
        metrics_by_date = _collect_load_metrics(warehouse, dataset, cleaned_df, rules)
        results = [
            _evaluate_delivery(dataset, day, metrics, rules)
            for day, metrics in metrics_by_date.items()
        ]
        if metrics_by_date:
            warehouse.admit(dataset)
        _quarantine_malformed(warehouse, dataset, cleaned_df, metrics_by_date)
        output_df = _records(cleaned_df)
        if rules:
            output_df = output_df.withColumn(
                "validation_status", F.lit(validation.PASSED)
            )
        output_counts = {r.run_date: r.rows_out for r in results if not r.failure}
        warehouse.loaded(dataset).replace_counted_days(output_df, output_counts)
    missing_results = _missing_input_results(
        dataset, set(expected) - metrics_by_date.keys()
    )
    return (
        log_load_results(warehouse, results + missing_results)
        if rules
        else log_load_results(warehouse, results) + missing_results
    )


def load_validated(
    warehouse: Warehouse,
    delivered: DataFrame,
    rates: ExchangeRates,
    rules: ValidationRules = ValidationRules(),
    expected: Collection[date] = (),
) -> list[LoadResult]:
    """Load valid transaction deliveries, then raise `DeliveriesRejectedError` if any failed."""
    results = load(warehouse, warehouse.transactions, delivered, rates, rules, expected)
    if any(result.failure for result in results):
        raise DeliveriesRejectedError(results)
    return results


def load_good_rows(
    warehouse: Warehouse,
    dataset: Dataset,
    delivered: DataFrame,
    rates: ExchangeRates,
    rules: ValidationRules = ValidationRules(),
    expected: Collection[date] = (),
) -> list[LoadResult]:
    """Publish valid rows and quarantine invalid ones with reasons, never rejecting a whole day."""
    warehouse.check(dataset)
    is_invalid = F.isnotnull("reasons")
    with cached(
        validation.with_failure_reasons(
            _clean_deliveries(delivered, dataset, rates), rules
        )
    ) as cached_df:
        cleaned_df = verify_optimistic_read(cached_df)
        metrics_by_date = _collect_load_metrics(
            warehouse,
            dataset,
            cleaned_df,
            n_bad=F.count_if(is_invalid & ~is_malformed(cleaned_df)),
        )
        invalid_counts = {
            day: metrics["n_bad"] for day, metrics in metrics_by_date.items()
        }
        valid_counts = {
            day: metrics["rows_out"] - metrics["n_bad"]
            for day, metrics in metrics_by_date.items()
        }
        if metrics_by_date:
            warehouse.admit(dataset)
        _quarantine_malformed(warehouse, dataset, cleaned_df, metrics_by_date)
        invalid_df = _records(cleaned_df).filter(is_invalid)
        valid_df = _records(cleaned_df).filter(~is_invalid)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_rows(dataset).replace_counted_days(
                invalid_df, invalid_counts
            ),
            lambda: warehouse.loaded(dataset).replace_counted_days(
                valid_df.drop("reasons"), valid_counts
            ),
        )
    results = [
        LoadResult(dataset.name, day, metrics["rows_in"], valid_counts[day], PASS)
        for day, metrics in metrics_by_date.items()
    ]
    return log_load_results(
        warehouse,
        results
        + _missing_input_results(dataset, set(expected) - metrics_by_date.keys()),
    )


def run_with_read_fallback(
    load_fn: Callable[[DataFrame], list[LoadResult]], read_fn: Callable[..., DataFrame]
) -> list[LoadResult]:
    """Run a load with an optimistic read, retrying with a safe read if any files are irregular."""
    try:
        return load_fn(read_fn(on_trust=True))
    except IrregularFilesError:
        log.info("some records span lines or repeat a header; the files are read again")
        return load_fn(read_fn(on_trust=False))


def log_load_results(
    warehouse: Warehouse, results: Sequence[LoadResult]
) -> list[LoadResult]:
    """Append a run log entry for every result and an alert for every failure, in date order."""
    results = sorted(results, key=lambda result: result.run_date)
    now = datetime.now(UTC)
    warehouse.alert_log.append(
        [
            Alert(r.run_date, task_name(r.dataset), r.failure)
            for r in results
            if r.failure
        ]
    )
    warehouse.run_log.append(
        [
            LogEntry(r.dataset, r.rows_in, r.rows_out, r.status, now, r.run_date)
            for r in results
        ]
    )
    return results


def _clean_deliveries(
    delivered: DataFrame, dataset: Dataset, rates: ExchangeRates | None
) -> DataFrame:
    """Parse and deduplicate before currency conversion, which shuffles less for the same result."""
    cleaned_df = deduplicate_with_counts(parse_columns(delivered, dataset))
    return rates.convert(cleaned_df, unlisted=_UNLISTED) if rates else cleaned_df


def _records(cleaned_df: DataFrame) -> DataFrame:
    """Drop malformed records and internal columns."""
    return cleaned_df.filter(~is_malformed(cleaned_df)).drop(
        *filter(is_working, cleaned_df.columns)
    )


def _collect_load_metrics(
    warehouse: Warehouse,
    dataset: Dataset,
    cleaned_df: DataFrame,
    rules: ValidationRules | None = None,
    **extra_counts: Column,
) -> dict[date, Row]:
    """Collect row counts, rule violations and `extra_counts` for each delivery.

    Logs a warning for each finding, such as a missing exchange rate.
    """
    counts = {
        "rows_in": F.sum(COPY_COUNT),
        "rows_out": F.count_if(~is_malformed(cleaned_df)),
        **{
            reason: F.count_if(is_malformed(cleaned_df, reason))
            for reason in _MALFORMED_REASONS
        },
        **extra_counts,
    }
    findings = (
        {MISSING_RATE: F.col(_UNLISTED)} if _UNLISTED in cleaned_df.columns else {}
    )
    if rules:
        counts |= rules.counts(cleaned_df)
        findings |= rules.offenders(cleaned_df)
    table = warehouse.findings(dataset.name)
    metrics_by_date = collect_delivery_metrics(cleaned_df, counts, findings, table)
    for day, metrics in metrics_by_date.items():
        for name in (name for name in findings if metrics[name].n):
            log.warning(
                "%s on %s: %s, listed in %s",
                name,
                day,
                format_finding(metrics[name]),
                table.path,
            )
    return metrics_by_date


def _evaluate_delivery(
    dataset: Dataset, day: date, metrics: Row, rules: ValidationRules | None
) -> LoadResult:
    rows_in = metrics["rows_in"]
    rows_out = metrics["rows_out"]
    issues = validation.issues(metrics) if rules else []
    issues += [
        f"{metrics[reason]} record(s) with {_MALFORMED_REASONS[reason]}"
        for reason in _MALFORMED_REASONS
        if metrics[reason]
    ]
    if issues:
        log.warning("%s of %s: %s", dataset.name, day, "; ".join(issues))
    if rules and issues:
        return LoadResult(
            dataset.name, day, rows_in, 0, FAIL, VALIDATION, tuple(issues)
        )
    log.info("%s of %s: %d rows in, %d out", dataset.name, day, rows_in, rows_out)
    status = PASS if rules else SUCCESS
    return LoadResult(
        dataset.name, day, rows_in, rows_out, status, issues=tuple(issues)
    )


def _missing_input_results(
    dataset: Dataset, days: Collection[date]
) -> list[LoadResult]:
    for day in sorted(days):
        log.warning("%s of %s: the input is missing or empty", dataset.name, day)
    return [LoadResult(dataset.name, day, 0, 0, FAIL, MISSING_INPUT) for day in days]


def _quarantine_malformed(
    warehouse: Warehouse,
    dataset: Dataset,
    cleaned_df: DataFrame,
    metrics_by_date: dict[date, Row],
) -> None:
    if MALFORMED in cleaned_df.columns:
        counts = {
            day: sum(metrics[reason] for reason in _MALFORMED_REASONS)
            for day, metrics in metrics_by_date.items()
        }
        warehouse.unfit_records(dataset.name).replace_counted_days(
            unfit_records(cleaned_df), counts
        )
