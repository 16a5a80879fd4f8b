"""Point-in-time exchange rate lookups and conversion to USD."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE
from daybook.frames import create_local_df, is_in_dates, evaluate_once
from daybook.operators.cleaning import source_has_column
from daybook.operators.joins import lookup_join
from daybook.sources.responses import parse_responses

log = logging.getLogger(__name__)

# Upper bound on a rate's size as a row relative to its size in JSON.
_ROW_TO_JSON_RATIO = 8

_ACCEPTED_ID = "if(reason IS NULL, response_id, NULL)"
_PERIODS_SCHEMA = (
    "fetch_date date, response_id bigint, body_bytes bigint, last_day date"
)


class _SnapshotPeriod(NamedTuple):
    """A snapshot and the last day on which it is known to be effective."""

    fetch_date: date
    response_id: int
    body_bytes: int
    last_day: date


class ExchangeRates:
    """Rates in units per USD, from API responses (response_id, fetch_date, http_status, body).

    A date's snapshot is its last accepted response. A day's effective rates come from the latest
    snapshot on or before it. The responses must not change while this instance is in use.
    """

    def __init__(
        self, responses: DataFrame, loader: Callable[[], DataFrame] | None = None
    ):
        self._received = responses
        self._parsed = parse_responses(responses)
        self._reread = loader

    @staticmethod
    def following(loader: Callable[[], DataFrame]) -> ExchangeRates:
        """Create an instance from `loader`, which `latest` calls again to reload the responses."""
        return ExchangeRates(loader(), loader)

    def latest(self) -> ExchangeRates:
        """Return freshly loaded rates for a long-running job, or `self` if there is no loader."""
        return ExchangeRates.following(self._reread) if self._reread else self

    def fetched_on(self, days: Collection[date]) -> ExchangeRates:
        """Return an instance restricted to the responses fetched on `days`."""
        return ExchangeRates(self._received.filter(is_in_dates("fetch_date", days)))

    def snapshot_dates(self) -> list[date]:
        return [period.fetch_date for period in self._periods]

    def snapshots(self) -> DataFrame:
        """Return (snapshot_date, body, rates) for every date with an accepted response."""
        return (
            self._parsed.groupBy(F.col("fetch_date").alias("snapshot_date"))
            .agg(
                *(
                    F.expr(f"max_by({name}, {_ACCEPTED_ID}) AS {name}")
                    for name in ("body", "rates")
                )
            )
            .filter(F.isnotnull("rates"))
        )

    def rejected(self) -> DataFrame:
        """Return the rejected responses with their `reason` and `error_type`."""
        validated = self._parsed.drop("rates").withColumn(
            "reason", evaluate_once(F.col("reason"))
        )
        return validated.filter(F.isnotnull("reason"))

    def listed_rates(self) -> DataFrame:
        """Return (snapshot_date, currency, rate, usable) for each currency in each snapshot."""
        return (
            self.snapshots()
            .selectExpr("snapshot_date", "explode(rates) AS (currency, rate)")
            .withColumn("usable", F.expr("coalesce(rate != 0, false)"))
        )

    def revisions(self) -> DataFrame:
        """Return (snapshot_date, currency, first_rate, rate) for rates revised intraday."""
        daily_rates = self._parsed.groupBy(
            F.col("fetch_date").alias("snapshot_date")
        ).agg(
            F.expr(f"min_by(rates, {_ACCEPTED_ID}) AS first"),
            F.expr(f"max_by(rates, {_ACCEPTED_ID}) AS last"),
        )
        rate_pairs = F.map_zip_with(
            "first", "last", lambda _, first, last: F.array(first, last)
        )
        return (
            daily_rates.select(
                "snapshot_date", F.explode(rate_pairs).alias("currency", "both")
            )
            .selectExpr(
                "snapshot_date", "currency", "both[0] AS first_rate", "both[1] AS rate"
            )
            .filter("first_rate IS DISTINCT FROM rate")
        )

    def in_force(self) -> DataFrame:
        """Return each day's effective rates, snapshot date and age, up to the last fetch date."""
        periods = create_local_df(
            self._received.sparkSession, self._periods, _PERIODS_SCHEMA
        )
        return (
            self._parsed.join(F.broadcast(periods), ["fetch_date", "response_id"])
            .selectExpr("*", "explode(sequence(fetch_date, last_day)) AS run_date")
            .selectExpr(
                "run_date",
                "explode_outer(rates) AS (currency, rate)",
                "fetch_date AS snapshot_date",
                "datediff(run_date, fetch_date) AS age_days",
            )
            # A plain explode would make the optimizer add a filter that parses each body again.
            .filter(F.isnotnull("currency"))
        )

    def with_rate(
        self, df: DataFrame, day: Column, currency: Column, output_col: str
    ) -> DataFrame:
        """Add `output_col`, a (rate, snapshot_date) struct as of `day`; null if none is listed."""
        rates = self.in_force().selectExpr(
            "run_date", "currency", f"struct(rate, snapshot_date) AS `{output_col}`"
        )
        estimated_bytes = _ROW_TO_JSON_RATIO * sum(
            period.body_bytes * ((period.last_day - period.fetch_date).days + 1)
            for period in self._periods
        )
        return self._join(df, rates, day, currency, estimated_bytes)

    def with_last_usable_rate(
        self, df: DataFrame, day: Column, currency: Column
    ) -> DataFrame:
        """Add `rate_date` and `rate` from the latest snapshot with a usable rate as of `day`.

        Forward-filling the rates to one row per day turns this as-of join into an equi-join.
        """
        window = Window.partitionBy("currency").orderBy("snapshot_date")
        valid_to = F.coalesce(
            F.date_sub(F.lead("snapshot_date").over(window), 1), self._last_day
        )
        rates = (
            self.listed_rates()
            .filter("usable")
            .withColumn("days", F.sequence("snapshot_date", valid_to))
            .selectExpr(
                "explode(days) AS run_date",
                "currency",
                "snapshot_date AS rate_date",
                "rate",
            )
        )
        return self._join(df, rates, day, currency, None)

    def convert(
        self, transactions: DataFrame, unlisted: str | None = None
    ) -> DataFrame:
        """Add `amount_in_usd` at the rate effective on `ingest_date`; null without a usable rate.

        If `unlisted` is set, add a column of that name holding the currency code wherever it is
        missing from the rates. Input without an amount or currency column is returned unchanged.
        """
        if not {"amount", "currency"} <= set(transactions.columns):
            log.warning("no amount or no currency column: nothing is converted")
            return transactions
        with_rates = self.with_rate(
            transactions, F.col(INGEST_DATE), F.col("currency"), "__quote"
        )
        columns: list[Column | str] = list(transactions.columns)
        amount_in_usd = F.try_divide("amount", "__quote.rate").alias("amount_in_usd")
        columns.insert(transactions.columns.index(INGEST_DATE), amount_in_usd)
        if unlisted:
            is_unlisted = F.isnull("__quote") & source_has_column(
                transactions, "amount"
            )
            columns.append(F.when(is_unlisted, F.upper("currency")).alias(unlisted))
        return with_rates.select(*columns)

    def _join(
        self,
        df: DataFrame,
        rates: DataFrame,
        day: Column,
        currency: Column,
        estimated_bytes: int | None,
    ) -> DataFrame:
        # Clamp to the last known day, whose rates carry forward to all later dates.
        lookup_day = F.when(day > self._last_day, self._last_day).otherwise(day)
        keyed = df.withColumns({"__day": lookup_day, "__code": F.upper(currency)})
        rates = rates.withColumnsRenamed({"run_date": "__day", "currency": "__code"})
        join_keys = ["__day", "__code"]
        return lookup_join(keyed, rates, join_keys, facts_bytes=estimated_bytes).drop(
            *join_keys
        )

    @cached_property
    def _last_day(self) -> Column:
        return F.lit(self._periods[-1].last_day if self._periods else None).cast("date")

    @cached_property
    def _periods(self) -> list[_SnapshotPeriod]:
        """Snapshot validity periods. Collects one small row per day, regardless of body size."""
        daily_summary = self._parsed.groupBy("fetch_date").agg(
            F.expr(f"max({_ACCEPTED_ID}) AS response_id"),
            F.expr(f"max_by(octet_length(body), {_ACCEPTED_ID})"),
        )
        fetches = sorted(daily_summary.collect(), key=lambda row: row.fetch_date)
        accepted = [row for row in fetches if row.response_id is not None]
        if not accepted:
            return []
        end_dates = [row.fetch_date - timedelta(days=1) for row in accepted[1:]]
        end_dates.append(fetches[-1].fetch_date)
        return [
            _SnapshotPeriod(*row, end_date)
            for row, end_date in zip(accepted, end_dates, strict=True)
        ]
