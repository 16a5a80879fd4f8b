"""Predefined exchange rate queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.datasets import INGEST_DATE, TRANSACTIONS
from daybook.rates import reports
from daybook.sources.tables import RawTables


def rates_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return all snapshot rates in long format (date, currency, rate) with a `usable` flag."""
    return RawTables(spark, folder).rates().listed_rates()


def rates_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective rates for each calendar day and their age in days."""
    return RawTables(spark, folder).rates().in_force()


def rate_point_lookup(spark: SparkSession, folder: str, code: str = "INR") -> DataFrame:
    """Look up one currency's rate in every snapshot."""
    return reports.get_rate_history(RawTables(spark, folder).rates(), code)


def rate_jumps(spark: SparkSession, folder: str, threshold: float = 0.03) -> DataFrame:
    """Find sudden rate changes that would distort converted amounts."""
    return reports.find_rate_jumps(RawTables(spark, folder).rates(), threshold)


def rate_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how intraday rate revisions affect the USD value of that day's delivery."""
    tables = RawTables(spark, folder)
    return reports.compute_revision_impact(tables.cleaned(TRANSACTIONS), tables.rates())


def currencies_without_rate(spark: SparkSession, folder: str) -> DataFrame:
    """List the currencies in each delivery that have no published rate."""
    tables = RawTables(spark, folder)
    currencies = tables.values(TRANSACTIONS, "currency", INGEST_DATE)
    return reports.find_currencies_without_rate(currencies, tables.rates())


def currency_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize usage and spelling variants for every currency in the transactions."""
    currencies = RawTables(spark, folder).values(TRANSACTIONS, "currency", INGEST_DATE)
    return reports.summarize_currency_usage(currencies)
