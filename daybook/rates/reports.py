"""Reports on exchange rates and on currency usage in transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import ACCEPTED_CURRENCIES, INGEST_DATE
from daybook.operators.ordered import with_row_number
from daybook.rates.book import ExchangeRates


def get_rate_history(rates: ExchangeRates, currency_code: str) -> DataFrame:
    """Return whether each snapshot lists `currency_code`, and at what rate."""
    return rates.snapshots().select(
        "snapshot_date",
        F.map_contains_key("rates", currency_code).alias("listed"),
        F.col("rates")[currency_code].alias("rate"),
    )


def find_rate_jumps(rates: ExchangeRates, threshold: float = 0.03) -> DataFrame:
    """Find rates whose relative change from the previous positive rate exceeds `threshold`."""
    window = Window.partitionBy("currency").orderBy("snapshot_date")
    return (
        rates.listed_rates()
        .filter(F.col("rate") > 0)
        .select(
            "currency",
            "snapshot_date",
            "rate",
            F.lag("snapshot_date").over(window).alias("previous_date"),
            F.lag("rate").over(window).alias("previous_rate"),
        )
        .withColumn("relative_change", F.col("rate") / F.col("previous_rate") - 1)
        .filter(F.abs("relative_change") > threshold)
    )


def compute_revision_impact(transactions: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Compute USD totals before and after intraday rate revisions, per delivery and currency.

    A load that ran before the revision stored `first_usd`; rerunning it would store `usd`.
    """
    totals = (
        transactions.dropna(subset=["amount", "currency"])
        .groupBy(INGEST_DATE, F.upper("currency").alias("currency"))
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount"))
    )
    revisions = rates.revisions().withColumnRenamed("snapshot_date", INGEST_DATE)
    return totals.join(revisions, [INGEST_DATE, "currency"]).withColumns(
        {
            "first_usd": F.try_divide("amount", "first_rate"),
            "usd": F.try_divide("amount", "rate"),
        }
    )


def find_currencies_without_rate(
    transactions: DataFrame, rates: ExchangeRates
) -> DataFrame:
    """Return each delivery's uppercased currencies with no rate, numbered in ascending order."""
    currency_counts = (
        transactions.filter(F.isnotnull("currency"))
        .groupBy(INGEST_DATE, F.upper("currency").alias("currency"))
        .agg(F.count("*").alias("n_rows"))
    )
    with_rates = rates.with_rate(
        currency_counts, F.col(INGEST_DATE), F.col("currency"), "quote"
    )
    unmatched = with_rates.filter(F.isnull("quote")).drop("quote")
    # Misaligned columns can give a delivery as many distinct currency values as it has rows.
    numbered = with_row_number(unmatched, [INGEST_DATE], ["currency"], "sort_no")
    return numbered.withColumn("sort_no", F.col("sort_no").cast("int"))


def summarize_currency_usage(
    transactions: DataFrame, accepted: Sequence[str] = ACCEPTED_CURRENCIES
) -> DataFrame:
    """Return row and spelling counts, date range and `accepted` flag per uppercased currency."""
    return (
        transactions.filter(F.isnotnull("currency"))
        .withColumnRenamed("currency", "spelling")
        .groupBy(F.upper("spelling").alias("currency"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("spelling").alias("n_spellings"),
            F.min(INGEST_DATE).alias("first_date"),
            F.max(INGEST_DATE).alias("last_date"),
        )
        .withColumn("accepted", F.col("currency").isin(*accepted))
    )
