"""Delivery-level checks: row counts, late arrivals, volume anomalies and resent data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import DATASETS, INGEST_DATE, Dataset
from daybook.frames import build_date_spine, collect_distinct_dates, is_in_dates
from daybook.functions.times import utc_date
from daybook.operators.cleaning import (
    COPY_COUNT,
    deduplicate_with_counts,
    parse_columns,
)

_BASELINE_DAYS = 7


def expected_deliveries(df: DataFrame) -> DataFrame:
    """Return (dataset, ingest_date) for both datasets and every date in the date range of `df`."""
    datasets = F.explode(F.array(*map(F.lit, DATASETS))).alias("dataset")
    return build_date_spine(df, INGEST_DATE).select(datasets, INGEST_DATE)


def count_load_rows(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the input rows and deduplicated output rows of each delivery."""
    return (
        deduplicate_with_counts(parse_columns(delivered, dataset))
        .groupBy(INGEST_DATE)
        .agg(F.sum(COPY_COUNT).alias("rows_in"), F.count("*").alias("rows_out"))
    )


def reconcile(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Reconcile row counts per delivery, separating exact from post-parsing duplicates."""
    cleaned = (
        parse_columns(deduplicate_with_counts(delivered), dataset)
        .groupBy(*delivered.columns)
        .agg(F.sum(COPY_COUNT).alias(COPY_COUNT), F.count("*").alias("spellings"))
    )
    rows_in = F.sum(COPY_COUNT)
    n_distinct_raw = F.sum("spellings")
    rows_out = F.count("*")
    return cleaned.groupBy(INGEST_DATE).agg(
        rows_in.alias("rows_in"),
        (rows_in - n_distinct_raw).alias("exact_repeats"),
        (n_distinct_raw - rows_out).alias("respelled_repeats"),
        rows_out.alias("rows_out"),
        (rows_in == rows_out).alias("counts_equal"),
    )


def arrival_lags(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each delivery's distinct rows by the lag in days from event date to ingest date."""
    lag = F.datediff(INGEST_DATE, utc_date(F.col(dataset.time_column))).alias(
        "lag_days"
    )
    return (
        parse_columns(delivered, dataset)
        .filter(F.isnotnull(dataset.time_column))
        .distinct()
        .groupBy(INGEST_DATE, lag)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", _share_of_delivery())
    )


def replays(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each delivery's distinct replayed rows by the date they were first delivered.

    A `share` near 1 means that the source resent an old file.
    """
    return (
        parse_columns(delivered, dataset)
        .groupBy(*dataset.columns)
        .agg(F.collect_set(INGEST_DATE).alias("dates"))
        .select(
            F.explode("dates").alias(INGEST_DATE),
            F.array_min("dates").alias("first_date"),
        )
        .groupBy(INGEST_DATE, "first_date")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", _share_of_delivery())
        .filter(F.col("first_date") < F.col(INGEST_DATE))
    )


def count_delivered_rows(delivered: DataFrame) -> DataFrame:
    return delivered.groupBy(INGEST_DATE).agg(F.count("*").alias("rows_in"))


def flag_volume_anomalies(
    counts: DataFrame, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Compare counts (dataset, ingest_date, rows_in) with the median of the previous seven days.

    A missing delivery counts as zero rows.
    """
    window = Window.partitionBy("dataset").orderBy(INGEST_DATE)
    prior_counts = F.sort_array(
        F.collect_list("rows_in").over(window.rowsBetween(-_BASELINE_DAYS, -1))
    )
    rows_in = F.col("rows_in")
    baseline = F.col("baseline")
    flag = (
        F.when(rows_in < baseline * min_ratio, "low")
        .when(rows_in > baseline * max_ratio, "high")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        expected_deliveries(counts)
        .join(counts, ["dataset", INGEST_DATE], "left")
        .fillna({"rows_in": 0})
        .withColumn(
            "baseline",
            F.when(
                F.size(prior_counts) == _BASELINE_DAYS,
                prior_counts[_BASELINE_DAYS // 2],
            ),
        )
        .withColumn("volume_flag", flag)
    )


def diff_resent_deliveries(
    original: DataFrame, resent: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the rows that loading `resent` would add to or remove from the dates it covers."""
    replaced = original.filter(
        is_in_dates(INGEST_DATE, collect_distinct_dates(resent, INGEST_DATE))
    )
    combined = replaced.withColumn("resent", F.lit(False)).unionByName(
        resent.withColumn("resent", F.lit(True))
    )
    change_kind = F.when(F.bool_and("resent"), "added").when(
        ~F.bool_or("resent"), "removed"
    )
    return (
        parse_columns(combined, dataset)
        .groupBy(*original.columns)
        .agg(change_kind.alias("change_kind"))
        .filter(F.isnotnull("change_kind"))
    )


def _share_of_delivery() -> Column:
    return F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(INGEST_DATE))
