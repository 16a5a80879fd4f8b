"""Sessionization: group each user's clicks into visits separated by an inactivity timeout.

Clicks are pre-aggregated into spans, time buckets one timeout wide, so no gap within a span can
exceed the timeout. The per-user window then sees one row per span instead of one per click, which
keeps even a shared guest account small. Spark's `session_window` would sort all of a user's clicks
in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import to_micros, micros_between, time_bucket

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def build_click_spans(
    clicks_df: DataFrame, timeout: timedelta, *group_cols: str
) -> DataFrame:
    """Aggregate clicks into (user_id, span, *group_cols, started, ended, n_clicks).

    Expects non-null `user_id` and `click_time`.
    """
    span = time_bucket(F.col("click_time"), timeout).alias("span")
    return clicks_df.groupBy("user_id", span, *group_cols).agg(
        F.min("click_time").alias("started"),
        F.max("click_time").alias("ended"),
        F.count("*").alias("n_clicks"),
    )


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge all spans with the same keys into one."""
    return spans_df.groupBy(*keys).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("n_clicks").alias("n_clicks"),
    )


def with_visit_no(spans_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Add each span's per-user visit number as `visit_no`. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    last_seen = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = micros_between(last_seen, F.col("started")) <= to_micros(timeout)
    return (
        spans_df.withColumn("__opens", F.when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_no", F.sum("__opens").over(user_window))
        .drop("__opens")
    )
