"""Per-delivery metrics for validation and run logs, and the values that trigger warnings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE
from daybook.frames import cached
from daybook.sinks.day_table import DatePartitionedTable


def collect_delivery_metrics(
    df: DataFrame,
    counts: Mapping[str, Column],
    findings: Mapping[str, Column],
    findings_table: DatePartitionedTable,
) -> dict[date, Row]:
    """Collect the `counts` aggregates and a summary of each finding, keyed by ingest date.

    A summary holds the finding's distinct count (`n`), minimum (`first`) and maximum (`last`), so
    only one small row per day reaches the driver. All distinct values are written to
    `findings_table` in ascending order, overwriting the partitions for those dates.
    """
    finding_cols = (expr.alias(name) for name, expr in findings.items())
    grouped = df.groupBy(INGEST_DATE, *finding_cols).agg(
        F.count("*").alias("__rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
    if not findings:
        return _collect_by_date(grouped)

    def summarize_finding(name: str) -> Column:
        bounds = F.min(name).alias("first"), F.max(name).alias("last")
        return F.struct(F.count_distinct(name).alias("n"), *bounds).alias(name)

    with cached(grouped):
        totals = (F.sum(name).alias(name) for name in counts)
        metrics_by_date = _collect_by_date(
            grouped.groupBy(INGEST_DATE).agg(*totals, *map(summarize_finding, findings))
        )
        days_with_findings = {
            day
            for day, metrics in metrics_by_date.items()
            if any(metrics[name].n for name in findings)
        }
        findings_table.empty_days(metrics_by_date.keys() - days_with_findings)
        if days_with_findings:
            value_counts = (
                grouped.unpivot(
                    [INGEST_DATE, "__rows"], list(findings), "finding", "value"
                )
                .filter("value IS NOT NULL")
                .groupBy(INGEST_DATE, "finding", "value")
                .agg(F.sum("__rows").alias("n_rows"))
            )
            findings_table.replace_placed_days(
                value_counts.orderBy(INGEST_DATE, "finding", "value")
            )
    return metrics_by_date


def format_finding(finding: Row) -> str:
    """Format a finding as its only value, or as its exact distinct count and value range."""
    if finding.n == 1:
        return f"the value {finding.first!r}"
    return f"{finding.n} values from {finding.first!r} to {finding.last!r}"


def _collect_by_date(metrics_df: DataFrame) -> dict[date, Row]:
    return {row[INGEST_DATE]: row for row in sorted(metrics_df.collect())}
