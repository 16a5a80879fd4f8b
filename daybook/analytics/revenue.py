"""Revenue in USD and other currencies. Inputs are current transactions unless otherwise noted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ACCEPTED_CURRENCIES, INGEST_DATE
from daybook.functions.times import to_micros, micros_between, time_bucket, utc_date
from daybook.functions.urls import campaign_of
from daybook.operators.ordered import as_of_join
from daybook.rates.book import ExchangeRates

_ATTRIBUTION_BUCKET_WIDTH = timedelta(hours=1)


def total_usd() -> Column:
    """Sum `amount_in_usd`, returning zero if there are no converted amounts."""
    return F.coalesce(F.sum("amount_in_usd"), F.lit(0.0))


def convert_at_transaction_date(
    transactions: DataFrame, rates: ExchangeRates
) -> DataFrame:
    """Convert each transaction to USD at the latest usable rate as of its transaction date."""
    txn_date = utc_date(F.col("txn_time"))
    return rates.with_last_usable_rate(
        transactions, txn_date, F.col("currency")
    ).select(
        "transaction_id",
        "amount",
        "currency",
        "txn_time",
        "rate_date",
        "rate",
        F.try_divide("amount", "rate").alias("amount_in_usd"),
    )


def revalue_at_month_end(transactions: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Compute USD value at ingestion and at month end, and the FX gain, per month and currency."""
    with_rates = rates.with_rate(
        rates.convert(transactions),
        F.last_day(INGEST_DATE),
        F.col("currency"),
        "closing",
    )
    booked_usd = F.col("amount_in_usd")
    closing_usd = F.try_divide("amount", "closing.rate")
    return (
        with_rates.filter(booked_usd.isNotNull() & closing_usd.isNotNull())
        .groupBy(
            F.trunc(INGEST_DATE, "month").alias("month_start"),
            F.upper("currency").alias("currency"),
        )
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum(booked_usd).alias("booked_usd"),
            F.sum(closing_usd).alias("closing_usd"),
            F.sum(closing_usd - booked_usd).alias("gain_usd"),
        )
    )


def compute_daily_revenue(
    transactions: DataFrame,
    rates: ExchangeRates,
    currencies: Sequence[str] = ACCEPTED_CURRENCIES,
) -> DataFrame:
    """Compute revenue per ingest date in each of `currencies`, using cross rates via USD."""
    daily_totals = (
        rates.convert(transactions)
        .groupBy(INGEST_DATE)
        .agg(F.count("amount_in_usd").alias("n_converted"), total_usd().alias("usd"))
        .withColumn("reporting_currency", F.explode(F.array(*map(F.lit, currencies))))
    )
    with_rates = rates.with_rate(
        daily_totals, F.col(INGEST_DATE), F.col("reporting_currency"), "quote"
    )
    revenue = F.col("usd") * F.nullif(F.col("quote.rate"), F.lit(0.0))
    return with_rates.select(
        INGEST_DATE, "reporting_currency", "n_converted", revenue.alias("revenue")
    )


def roll_up_revenue(converted_txns: DataFrame) -> DataFrame:
    """Aggregate converted transactions by day and currency, with subtotals and a grand total."""
    grains = F.array(*map(F.lit, ("day_currency", "day", "currency", "total")))
    return (
        converted_txns.dropna(subset=["txn_time", "currency"])
        .withColumns(
            {"txn_date": utc_date(F.col("txn_time")), "currency": F.upper("currency")}
        )
        .cube("txn_date", "currency")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.count("*").alias("n_transactions"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.isnull("amount_in_usd")).alias("n_unconverted"),
            total_usd().alias("revenue_usd"),
        )
        .select(
            "grain",
            "txn_date",
            "currency",
            "n_transactions",
            "n_users",
            "n_unconverted",
            "revenue_usd",
        )
    )


def aggregate_spending_by_user(loaded_txns: DataFrame) -> DataFrame:
    """Compute each user's loaded row count, number of distinct ingest dates and USD total."""
    return (
        loaded_txns.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(INGEST_DATE).alias("n_dates"),
            total_usd().alias("total_usd"),
        )
    )


def attribute_to_campaigns(
    transactions: DataFrame,
    clicks: DataFrame,
    lookback: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Add the `campaign` and `click_time` of the user's last campaign click within `lookback`.

    Timestamp ties go to the campaign that sorts first. `clicks` may contain duplicates.
    """
    touchpoints = (
        clicks.filter(F.col("page_url").contains("src="))
        .groupBy("user_id", "click_time")
        .agg(F.min(campaign_of(F.col("page_url"))).alias("campaign"))
        .filter(F.isnotnull("campaign"))
    )
    joined = as_of_join(
        transactions,
        touchpoints,
        ["user_id"],
        "txn_time",
        "click_time",
        lambda ts: time_bucket(ts, _ATTRIBUTION_BUCKET_WIDTH),
    )
    within_lookback = micros_between(
        F.col("click_time"), F.col("txn_time")
    ) <= to_micros(lookback)
    return joined.withColumns(
        {
            name: F.when(within_lookback, F.col(name))
            for name in ("campaign", "click_time")
        }
    )
