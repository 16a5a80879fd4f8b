"""Page view and navigation analytics. Input clicks must be deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.sessions import SESSION_BUCKET_WIDTH
from daybook.functions.times import hour_start, time_bucket, utc_date
from daybook.functions.urls import page_of
from daybook.operators.graphs import hop_distances, page_rank
from daybook.operators.joins import with_group_total
from daybook.operators.ordered import with_lag
from daybook.scratch import materialize


def _page_views(clicks: DataFrame) -> DataFrame:
    valid_clicks = clicks.dropna(subset=["page_url", "click_time"])
    return valid_clicks.withColumn("page", page_of(F.col("page_url")))


def count_hourly_views(clicks: DataFrame) -> DataFrame:
    """Count clicks per UTC hour and page."""
    return (
        _page_views(clicks)
        .groupBy(hour_start(F.col("click_time")).alias("hour_start"), "page")
        .agg(F.count("*").alias("n_clicks"))
    )


def get_top_pages(clicks: DataFrame, n_pages: int = 10) -> DataFrame:
    """Return each day's most viewed pages. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("click_date").orderBy(F.desc("n_clicks"), "page")
    return (
        _page_views(clicks)
        .groupBy(utc_date(F.col("click_time")).alias("click_date"), "page")
        .agg(
            F.count("*").alias("n_clicks"), F.count_distinct("user_id").alias("n_users")
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= n_pages)
        .select("click_date", "rank_no", "page", "n_clicks", "n_users")
    )


def count_page_transitions(clicks: DataFrame) -> DataFrame:
    """Count in-session transitions per page pair. A null `from_page` marks a session start."""
    views = (
        _page_views(clicks)
        .filter(F.isnotnull("session_id"))
        .select("session_id", "click_time", F.col("page").alias("to_page"))
    )
    transitions = with_lag(
        views,
        ["session_id"],
        ["click_time", "to_page"],
        time_bucket(F.col("click_time"), SESSION_BUCKET_WIDTH),
        "to_page",
        "from_page",
    )
    return transitions.groupBy("from_page", "to_page").agg(
        F.count("*").alias("n_moves")
    )


def compute_transition_probabilities(clicks: DataFrame) -> DataFrame:
    """Compute the probability of each page transition given its source page."""
    transitions = materialize(
        count_page_transitions(clicks).filter(F.isnotnull("from_page"))
    ).rows
    return with_group_total(transitions, ["from_page"], "n_moves", "total").select(
        *transitions.columns, (F.col("n_moves") / F.col("total")).alias("share")
    )


def compute_page_rank(
    clicks: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each page's PageRank, weighting edges by transition count and ignoring self-loops."""
    nodes, edges = _build_site_graph(clicks)
    return page_rank(nodes, edges, damping, tolerance).toDF("page", "importance")


def compute_click_depth(clicks: DataFrame, home_page: str = "/") -> DataFrame:
    """Compute the shortest path length from `home_page` to each page, or null if unreachable."""
    nodes, edges = _build_site_graph(clicks)
    distances = hop_distances(nodes.filter(F.col("node") == home_page), edges)
    return nodes.join(distances, "node", "left").toDF("page", "depth")


def _build_site_graph(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = materialize(
        count_page_transitions(clicks).toDF("source", "target", "weight")
    ).rows
    nodes = edges.select(F.col("target").alias("node")).distinct()
    return nodes, edges.filter(F.col("source") != F.col("target"))
