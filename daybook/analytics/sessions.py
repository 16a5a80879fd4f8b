"""Session summaries, sessionization and checkout funnel analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.functions.times import to_micros, shift_timestamp, time_bucket, utc_date
from daybook.functions.urls import page_of
from daybook.operators.ordered import PART, CarryAggregate, in_parts
from daybook.operators.visits import (
    INACTIVITY_TIMEOUT,
    build_click_spans,
    merge_spans,
    with_visit_no,
)
from daybook.scratch import materialize

# Sort sessions within time buckets of this width so long-running bot sessions don't cause skew.
SESSION_BUCKET_WIDTH = timedelta(minutes=10)

PAYMENT_KEY = ("transaction_id", "user_id", "txn_time")

_FUNNEL_STEPS = ("product", "cart", "checkout", "thanks")


def summarize_sessions(clicks: DataFrame) -> DataFrame:
    """Compute each session's counts, time span and entry/exit pages from deduplicated clicks."""
    clicks = clicks.filter(F.isnotnull("session_id"))
    page_stats = clicks.groupBy(
        "session_id", page_of(F.col("page_url")).alias("page")
    ).agg(
        F.count("*").alias("n_clicks"),
        F.min("click_time").alias("first"),
        F.max("click_time").alias("last"),
    )
    has_page_and_time = F.isnotnull("page") & F.isnotnull("first")
    sessions = page_stats.groupBy("session_id").agg(
        F.sum("n_clicks").alias("n_clicks"),
        F.count("page").alias("n_pages"),
        F.min("first").alias("started"),
        F.max("last").alias("ended"),
        F.min(F.when(has_page_and_time, F.struct("first", "page")))["page"].alias(
            "entry_page"
        ),
        F.max(F.when(has_page_and_time, F.struct("last", "page")))["page"].alias(
            "exit_page"
        ),
    )
    user_counts = clicks.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return sessions.join(user_counts, "session_id").select(
        "session_id", "n_clicks", "n_users", *sessions.columns[2:]
    )


def sessionize_clicks(
    clicks: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Sessionize deduplicated clicks into per-user visits and count browser sessions per visit."""
    valid_clicks = clicks.dropna(subset=["user_id", "click_time"])
    session_spans = materialize(
        build_click_spans(valid_clicks, timeout, "session_id")
    ).rows
    user_spans = with_visit_no(merge_spans(session_spans, "user_id", "span"), timeout)
    return (
        session_spans.join(
            user_spans.select("user_id", "span", "visit_no"), ["user_id", "span"]
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("n_clicks").alias("n_clicks"),
            F.count_distinct("session_id").alias("n_sessions"),
        )
    )


def funnel(clicks: DataFrame) -> DataFrame:
    """Count sessions that reach the product, cart, checkout and order stages, by start date.

    Stages must be reached in that order. For each time bucket of a session, a window computes the
    minimum prior stage required to reach each stage within the bucket. These small summaries are
    then folded in time order. Oversized buckets are split further. `clicks` may contain duplicates.
    """
    page = page_of(F.col("page_url"))
    stage = F.col("stage")
    required_stage = F.col("needs")
    stages = range(1, len(_FUNNEL_STEPS) + 1)
    stage_expr = F.when(page.startswith(f"/{_FUNNEL_STEPS[0]}/"), 1)
    for stage_no in stages[1:]:
        stage_expr = stage_expr.when(
            page == f"/{_FUNNEL_STEPS[stage_no - 1]}", stage_no
        )

    events = (
        clicks.dropna(subset=["session_id", "click_time"])
        .withColumn("stage", stage_expr)
        .select(
            "session_id",
            time_bucket(F.col("click_time"), SESSION_BUCKET_WIDTH).alias("slice"),
            stage,
            F.when(stage.isNotNull(), F.col("click_time")).alias("time"),
        )
        .distinct()
    )
    partition_cols = ["session_id", "slice"]
    order_cols = ["time", "stage"]
    events = in_parts(events, partition_cols, order_cols).withColumn("needs", stage - 1)
    running_window = Window.partitionBy(*partition_cols, PART).orderBy(*order_cols)
    for stage_no in stages[1:]:
        prev_required = F.min(F.when(stage == stage_no - 1, required_stage)).over(
            running_window
        )
        events = events.withColumn(
            "needs", F.least(required_stage, F.when(stage == stage_no, prev_required))
        )
    bucket_summaries = events.groupBy(*partition_cols, PART).agg(
        F.array(
            *(F.min(F.when(stage == stage_no, required_stage)) for stage_no in stages)
        ).alias("needs")
    )

    def advance_stage(acc: Column, summary: Column) -> Column:
        return F.greatest(
            acc, *(F.when(summary["needs"][n - 1] <= acc, n) for n in stages)
        )

    sorted_summaries = F.sort_array(F.collect_list(F.struct("slice", PART, "needs")))
    sessions = bucket_summaries.groupBy("session_id").agg(
        utc_date(
            F.timestamp_micros(F.min("slice") * to_micros(SESSION_BUCKET_WIDTH))
        ).alias("start_date"),
        F.aggregate(sorted_summaries, F.lit(0), advance_stage).alias("reached"),
    )
    return sessions.groupBy("start_date").agg(
        F.count("*").alias("n_sessions"),
        *(
            F.count_if(F.col("reached") >= n).alias(f"n_{_FUNNEL_STEPS[n - 1]}")
            for n in stages
        ),
    )


def clicks_before(
    payments: DataFrame, clicks: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the user's click count and first click time in each payment's `lookback` window.

    Payments (transaction_id, user_id, txn_time) and clicks must be deduplicated. Payments with no
    matching clicks are omitted. Time buckets are as wide as the lookback, so each window covers
    the start of the payment's bucket and the end of the previous one. Running counts cover both,
    avoiding a range join. Oversized buckets are split into parts, with totals carried across them.
    """
    lower_side, upper_side = -1, 1
    txn_time = F.col("txn_time")
    bounds = F.array(
        F.struct(
            shift_timestamp(txn_time, -lookback).alias("time"),
            F.lit(lower_side).alias("side"),
        ),
        F.struct(txn_time.alias("time"), F.lit(upper_side).alias("side")),
    )
    events = union_all(
        [
            payments.dropna(subset=["user_id", "txn_time"]).select(
                *PAYMENT_KEY, F.inline(bounds)
            ),
            clicks.dropna(subset=["user_id", "click_time"]).select(
                "user_id",
                "click_time",
                F.col("click_time").alias("time"),
                F.lit(0).alias("side"),
            ),
        ]
    ).withColumn("slice", time_bucket(F.col("time"), lookback))

    partition_cols = ["user_id", "slice"]
    order_cols = ["time", "side"]
    click_time = F.col("click_time")
    click_indicator = click_time.isNotNull().cast("long")
    partitioned_events = in_parts(
        events,
        partition_cols,
        order_cols,
        n_earlier=CarryAggregate(F.sum, click_indicator),
        n_later=CarryAggregate(F.sum, click_indicator, later=True),
        first_earlier=CarryAggregate(F.min, click_time),
        first_later=CarryAggregate(F.min, click_time, later=True),
    )
    window = Window.partitionBy(*partition_cols, PART).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_running, n_total = (
        F.count(click_time).over(frame) for frame in (running_window, full_window)
    )
    n_before = n_running + F.zeroifnull("n_earlier")
    n_after = n_total - n_running + F.zeroifnull("n_later")
    first_before = F.least(F.min(click_time).over(running_window), "first_earlier")
    first_after = F.least(
        F.expr("lead(click_time) IGNORE NULLS").over(window), "first_later"
    )
    is_upper_bound = F.col("side") == upper_side
    return (
        partitioned_events.withColumns(
            {
                "n_clicks": F.when(is_upper_bound, n_before).otherwise(n_after),
                "first": F.when(is_upper_bound, first_before).otherwise(first_after),
            }
        )
        .filter((F.col("side") != 0) & (F.col("n_clicks") > 0))
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            F.min("first").alias("first_click_time"),
        )
    )
