"""Entry points that train a model on a folder of raw tables and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.datasets import CLICKSTREAM
from daybook.models import anomalies, currencies, purchases, segments, traffic
from daybook.sources.tables import RawTables


def session_purchase_model(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict purchase probability from the first click of sessions on or after `cutoff`."""
    return purchases.predict_purchases(
        RawTables(spark, folder).values(CLICKSTREAM), cutoff
    )


def user_segments(spark: SparkSession, folder: str, n_segments: int = 4) -> DataFrame:
    """Segment users by the site sections they visit."""
    return segments.segment_users(RawTables(spark, folder).clicks(), n_segments)


def currency_repair_model(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict the currency where the code is missing or malformed, and for held-out transactions."""
    return currencies.suggest_currencies(
        RawTables(spark, folder).current_transactions(), cutoff
    )


def hourly_traffic_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Return a week of forecast and actual hourly clicks for monitoring data loads."""
    return traffic.forecast_week(RawTables(spark, folder).clicks(), first_day)


def transaction_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score how far each valid transaction deviates from its user's profile."""
    tables = RawTables(spark, folder)
    usd_transactions = tables.rates().convert(tables.current_transactions())
    click_times = tables.values(CLICKSTREAM).select("user_id", "click_time").distinct()
    return anomalies.score_transactions(usd_transactions, click_times)
