"""User analytics: activity, retention and account linking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.revenue import total_usd
from daybook.functions.times import utc_date, week_start
from daybook.operators.graphs import connected_components
from daybook.operators.joins import lookup_join
from daybook.scratch import materialize


def summarize_activity(clicks: DataFrame, converted_txns: DataFrame) -> DataFrame:
    """Aggregate deduplicated clicks and current, USD-converted transactions to one row per user."""
    click_stats = clicks.groupBy("user_id").agg(
        F.count("*").alias("n_clicks"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.max("click_time").alias("last_click_time"),
    )
    txn_stats = converted_txns.groupBy("user_id").agg(
        F.count("*").alias("n_transactions"),
        total_usd().alias("spend_usd"),
        F.max("txn_time").alias("last_txn_time"),
    )
    has_user = F.isnotnull("user_id")
    return (
        click_stats.filter(has_user)
        .join(txn_stats.filter(has_user), "user_id", "full")
        .fillna(0)
    )


def get_active_days(df: DataFrame, time_column: str) -> DataFrame:
    """Return (user_id, day) for each row with a non-null user ID and timestamp."""
    return df.dropna(subset=["user_id", time_column]).select(
        "user_id", utc_date(F.col(time_column)).alias("day")
    )


def compute_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention rates, assigning users to cohorts by their first active week."""
    return (
        activity.select("user_id", week_start(F.col("day")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "retention",
            F.col("n_users") / F.max("n_users").over(Window.partitionBy("cohort_week")),
        )
    )


def count_rolling_active_users(
    activity: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active user counts over each trailing window, for every day with activity.

    Each active day is carried forward only until the user's next one. This avoids double counting
    and lets the counts be aggregated before they are exploded across the following days.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    age = F.col("age")
    return (
        activity.distinct()
        .withColumn(
            "lasts",
            F.least(F.datediff(next_active_day, "day"), F.lit(max(window_days))),
        )
        .groupBy("day", "lasts")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("day", age).alias("click_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                F.sum(F.when(age < n, F.col("count"))).alias(f"users_{n}d")
                for n in window_days
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def group_linked_accounts(clicks: DataFrame) -> DataFrame:
    """Link accounts by shared sessions and return each user's group ID (min user ID) and size."""
    user_sessions = materialize(
        clicks.filter(F.isnotnull("user_id")).select("user_id", "session_id").distinct()
    ).rows
    valid_sessions = user_sessions.filter(F.isnotnull("session_id"))
    # Link each session's users to its minimum user ID to avoid generating all pairwise edges.
    shared_sessions = (
        valid_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("n_users"))
        .filter(F.col("n_users") > 1)
        .drop("n_users")
    )
    edges = lookup_join(valid_sessions, shared_sessions, ["session_id"], "inner")
    components = connected_components(edges.withColumnRenamed("user_id", "source"))
    user_groups = (
        user_sessions.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("group_id"))
    )
    group_sizes = components.groupBy(F.col("component").alias("group_id")).count()
    return lookup_join(user_groups, group_sizes, ["group_id"]).select(
        "user_id", "group_id", (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    )
