"""Built-in revenue, session, page and user reports over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics import pages, revenue, sessions, sketches, users
from daybook.datasets import CLICKSTREAM, DATASETS
from daybook.frames import union_all
from daybook.functions.urls import page_of
from daybook.sinks.warehouse import Warehouse
from daybook.sources.tables import RawTables


def usd_at_transaction_date(spark: SparkSession, folder: str) -> DataFrame:
    """Convert transactions to USD at the transaction date's rate rather than the ingest date's."""
    tables = RawTables(spark, folder)
    return revenue.convert_at_transaction_date(
        tables.current_transactions(), tables.rates()
    )


def fx_month_end_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Revalue each month's transactions at month-end rates and report the FX gain or loss."""
    tables = RawTables(spark, folder)
    return revenue.revalue_at_month_end(tables.current_transactions(), tables.rates())


def revenue_in_reporting_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue in each accepted currency."""
    tables = RawTables(spark, folder)
    return revenue.compute_daily_revenue(tables.current_transactions(), tables.rates())


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate USD revenue by day and currency, with subtotals and a grand total."""
    tables = RawTables(spark, folder)
    return revenue.roll_up_revenue(
        tables.rates().convert(tables.current_transactions())
    )


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each transaction's USD value to the user's last campaign click within 7 days."""
    tables = RawTables(spark, folder)
    attributed = revenue.attribute_to_campaigns(
        tables.current_transactions(), tables.values(CLICKSTREAM)
    )
    converted = tables.rates().convert(attributed)
    return converted.select("transaction_id", "amount_in_usd", "campaign", "click_time")


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each browser session's activity counts, time span, entry page and exit page."""
    return sessions.summarize_sessions(RawTables(spark, folder).clicks())


def inactivity_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's clicks into visits using a 30-minute inactivity timeout."""
    return sessions.sessionize_clicks(RawTables(spark, folder).clicks())


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sessions at each funnel stage: product, cart, checkout and order."""
    return sessions.funnel(RawTables(spark, folder).values(CLICKSTREAM))


def top_pages_daily(spark: SparkSession, folder: str, n_pages: int = 10) -> DataFrame:
    """Return each day's most viewed pages."""
    return pages.get_top_pages(RawTables(spark, folder).clicks(), n_pages)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute page-to-page transition probabilities within sessions."""
    return pages.compute_transition_probabilities(RawTables(spark, folder).clicks())


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's PageRank from observed page transitions."""
    return pages.compute_page_rank(RawTables(spark, folder).clicks())


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's click depth from the home page, using observed page transitions."""
    return pages.compute_click_depth(RawTables(spark, folder).clicks())


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize browsing and spending in one row per user."""
    tables = RawTables(spark, folder)
    return users.summarize_activity(
        tables.clicks(), tables.rates().convert(tables.current_transactions())
    )


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention, counting both clicks and payments as activity."""
    tables = RawTables(spark, folder)
    activity = (
        users.get_active_days(tables.values(d), d.time_column)
        for d in DATASETS.values()
    )
    return users.compute_retention(union_all(activity))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    clicks = RawTables(spark, folder).values(CLICKSTREAM)
    return users.count_rolling_active_users(
        users.get_active_days(clicks, CLICKSTREAM.time_column)
    )


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared sessions."""
    user_sessions = RawTables(spark, folder).values(
        CLICKSTREAM, "user_id", "session_id"
    )
    return users.group_linked_accounts(user_sessions)


def approx_active_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from daily sketches written to `output`."""
    clicks = RawTables(spark, folder).values(CLICKSTREAM)
    activity = users.get_active_days(clicks, CLICKSTREAM.time_column)
    table = Warehouse(spark, output).table(
        "sketches/users", sketches.USER_SKETCHES_SCHEMA, "day"
    )
    table.replace_days(sketches.build_daily_user_sketches(activity))
    return sketches.estimate_active_users(table.read())


def approx_usd_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of USD amounts per currency."""
    return sketches.estimate_usd_quantiles(
        RawTables(spark, folder).converted_transactions()
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent users, sessions and pages in the raw clickstream."""
    keys = {
        "user_id": F.col("user_id"),
        "session_id": F.col("session_id"),
        "page": page_of(F.col("page_url")),
    }
    clicks = RawTables(spark, folder).values(
        CLICKSTREAM, "user_id", "session_id", "page_url"
    )
    return sketches.find_heavy_hitters(clicks, keys)
