"""Streaming jobs that maintain page views, visits and the clicks preceding each payment."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.analytics.pages import count_hourly_views
from daybook.analytics.sessions import PAYMENT_KEY, clicks_before
from daybook.datasets import CLICKSTREAM, INGEST_DATE
from daybook.frames import run_concurrently, union_all
from daybook.functions.times import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from daybook.operators.cleaning import parse_columns
from daybook.operators.joins import BloomFilter
from daybook.operators.visits import (
    INACTIVITY_TIMEOUT,
    build_click_spans,
    merge_spans,
    with_visit_no,
)
from daybook.plans.merges import ClickHistory
from daybook.scratch import materialize
from daybook.sinks.warehouse import Warehouse
from daybook.streaming.arrivals import StreamingJob

_DAY = timedelta(days=1)
_EPOCH = date(1970, 1, 1)
# Shrink time-range Bloom filters by this factor. The false positive rate is at most a few percent.
_BLOOM_FILTER_COST_RATIO = 4


class _IncrementalClickAggregate(StreamingJob):
    """Incremental aggregate that counts each distinct click once, in the batch it first appears in.

    The table version is the last committed batch ID, which makes replays idempotent. Only existing
    rows whose `keys` match the batch are shuffled.
    """

    keys: list[str]

    def __init__(self, warehouse: Warehouse, name: str, schema: str, part: Column):
        super().__init__(warehouse, name, warehouse.clickstream)
        self._clicks = ClickHistory(warehouse, f"{self.folder}/clicks")
        self._table = warehouse.versioned_table(f"{self.folder}/result", schema, part)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.version() >= batch_id:
            return
        counts = self._clicks.merge(batch_df, batch_id)
        if days := counts.keys() - {None}:
            updates_df = self._summary(
                self._clicks.table.read(days).filter(F.col("batch_id") == batch_id)
            )
            partitions = self._parts_changed_on(days)
            existing_df = self._table.read(partitions)
            bloom = BloomFilter(updates_df, self.keys, sum(counts.values()))
            merged_df = self._combined(
                union_all([bloom.passed(existing_df), updates_df])
            )
            self._table.commit(
                merged_df, partitions, batch_id, unchanged=bloom.held_back(existing_df)
            )

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _parts_changed_on(self, days: set[date]) -> set[int]:
        """Return the partitions that clicks on the given dates can affect."""

    @abstractmethod
    def _summary(self, clicks: DataFrame) -> DataFrame:
        """Aggregate clicks into rows with the result table's schema."""

    @abstractmethod
    def _combined(self, rows: DataFrame) -> DataFrame:
        """Merge existing and new partial aggregates that belong to the same group."""


class HourlyPageViews(_IncrementalClickAggregate):
    """Distinct click counts per hour and page, partitioned by day."""

    keys = ["hour_start", "page"]

    def __init__(self, warehouse: Warehouse):
        schema = "hour_start timestamp, page string, n_clicks bigint"
        super().__init__(
            warehouse, "hourly_page_views", schema, _day_partition("hour_start")
        )

    def _parts_changed_on(self, days: set[date]) -> set[int]:
        return _to_epoch_days(days)

    def _summary(self, clicks: DataFrame) -> DataFrame:
        return count_hourly_views(clicks)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum("n_clicks").alias("n_clicks"))


class Visits(_IncrementalClickAggregate):
    """Sessionize each user's clicks into visits. New clicks extend or merge adjacent visits.

    Visits are partitioned by end date, so a click can only affect its own date and the two adjacent
    ones. The rare visits lasting about a day or more are stored in a dedicated partition.
    """

    keys = ["user_id"]
    _LONG_VISITS = 10**7

    def __init__(self, warehouse: Warehouse, timeout: timedelta = INACTIVITY_TIMEOUT):
        if not timedelta(0) < timeout < _DAY:
            raise ValueError("the pause must be positive and shorter than a day")
        is_long = micros_between(F.col("started"), F.col("ended")) > to_micros(
            _DAY - timeout
        )
        super().__init__(
            warehouse,
            "visits",
            f"user_id {warehouse.clickstream.id_type}, started timestamp, ended timestamp,"
            " n_clicks bigint",
            F.when(is_long, self._LONG_VISITS).otherwise(_day_partition("ended")),
        )
        self._pause = timeout

    def _parts_changed_on(self, days: set[date]) -> set[int]:
        return {self._LONG_VISITS, *_to_epoch_days(_offset_dates(days, -1, 0, 1))}

    def _summary(self, clicks: DataFrame) -> DataFrame:
        return build_click_spans(clicks.filter(F.isnotnull("user_id")), self._pause)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return merge_spans(with_visit_no(rows, self._pause), "user_id", "visit_no")


class ClicksBeforePayments(StreamingJob):
    """Match each payment to the clicks in its lookback window, regardless of arrival order.

    Clicks and payments are stored with the ID of the batch they first appeared in. A batch only
    recomputes payments with a nearby click by the same user, where the payment or the click is new,
    and only joins the clicks near those payments. Matches can only gain clicks, so the merge is
    idempotent.
    """

    def __init__(
        self, warehouse: Warehouse, lookback: timedelta = timedelta(minutes=30)
    ):
        if not timedelta(0) < lookback <= _DAY:
            raise ValueError("the lookback must be positive and at most a day")
        super().__init__(
            warehouse, "clicks_before_payments", *warehouse.datasets.values()
        )
        self._lookback = lookback
        self._clicks = ClickHistory(warehouse, f"{self.folder}/clicks")
        key_ddl = ", ".join(
            f"{name} {warehouse.transactions.types[name]}" for name in PAYMENT_KEY
        )
        self._payments = warehouse.table(
            f"{self.folder}/payments",
            f"{key_ddl}, batch_id bigint, txn_date date",
            "txn_date",
        )
        self._matches = warehouse.versioned_table(
            f"{self.folder}/result",
            f"{key_ddl}, n_clicks bigint, first_click_time timestamp",
            _day_partition("txn_time"),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        clicks, transactions = streams
        payments = transactions.select(*PAYMENT_KEY)
        return union_all([clicks.withColumn("is_click", F.lit(True)), payments])

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        new_clicks = batch_df.filter("is_click").select(
            *CLICKSTREAM.columns, INGEST_DATE
        )
        click_counts, payment_counts = run_concurrently(
            batch_df.sparkSession,
            lambda: self._clicks.merge(new_clicks, batch_id),
            lambda: self._store_payments(
                batch_df.filter(F.isnull("is_click")), batch_id
            ),
        )
        days = _offset_dates(click_counts.keys() - {None}, 0, 1) | payment_counts.keys()
        if not days:
            return
        payments = self._payments.read(days)
        clicks = self._clicks.table.read(_offset_dates(days, -1, 0)).filter(
            F.isnotnull("user_id")
        )
        n_clicks = sum(click_counts.values())
        n_payments = sum(payment_counts.values())

        # A payment stored without a batch ID may belong to this batch, so treat it as new.
        is_new = F.ifnull("batch_id", F.lit(batch_id)) == batch_id
        lookback_filter = _TimeRangeBloomFilter(
            payments.filter(is_new), "txn_time", -self._lookback, n_payments
        )
        candidate_clicks = clicks.filter(is_new).union(
            lookback_filter.passed(clicks.filter(~is_new), "click_time")
        )
        lookahead_filter = _TimeRangeBloomFilter(
            candidate_clicks, "click_time", self._lookback, max(n_clicks, n_payments)
        )
        candidate_payments = materialize(
            lookahead_filter.passed(payments, "txn_time").select(*PAYMENT_KEY)
        )
        if candidate_payments.n_rows:
            self._match(
                candidate_payments.rows,
                candidate_payments.n_rows,
                clicks,
                _to_epoch_days(days),
            )
        candidate_payments.discard()

    def read(self) -> DataFrame:
        return self._matches.read()

    def _store_payments(self, raw_df: DataFrame, batch_id: int) -> dict[date, int]:
        payments = parse_columns(raw_df.select(*PAYMENT_KEY), self.inputs[1]).dropna()
        metadata_cols = {
            "batch_id": F.lit(batch_id).cast("long"),
            "txn_date": utc_date(F.col("txn_time")),
        }
        return self._payments.insert_missing(
            payments.withColumns(metadata_cols), PAYMENT_KEY
        )

    def _match(
        self,
        payments: DataFrame,
        n_payments: int,
        clicks: DataFrame,
        partitions: set[int],
    ) -> None:
        bloom = _TimeRangeBloomFilter(payments, "txn_time", -self._lookback, n_payments)
        existing_df = self._matches.read(partitions)
        matches = (
            bloom.passed(existing_df, "txn_time")
            .unionByName(
                clicks_before(
                    payments, bloom.passed(clicks, "click_time"), self._lookback
                )
            )
            .groupBy(*PAYMENT_KEY)
            .agg(
                F.max("n_clicks").alias("n_clicks"),
                F.min("first_click_time").alias("first_click_time"),
            )
        )
        self._matches.commit(
            matches, partitions, unchanged=bloom.held_back(existing_df, "txn_time")
        )


class _TimeRangeBloomFilter:
    """Bloom filter on per-user ranges from `time` to `time + offset`; `offset` may be negative."""

    def __init__(self, rows: DataFrame, time: str, offset: timedelta, n_rows: int):
        # A range is shorter than a bucket, so the buckets of its two endpoints cover it.
        self._width = 2 * abs(offset)
        buckets = (
            time_bucket(ts, self._width)
            for ts in (F.col(time), shift_timestamp(F.col(time), offset))
        )
        keys_df = rows.select("user_id", F.explode(F.array(*buckets)).alias("slice"))
        self._sieve = BloomFilter(
            keys_df, ["user_id", "slice"], n_rows // _BLOOM_FILTER_COST_RATIO
        )

    def passed(self, rows: DataFrame, time: str) -> DataFrame:
        """Return all rows whose `time` is in one of their user's ranges, plus false positives."""
        return self._sieve.passed(self._sliced(rows, time)).drop("slice")

    def held_back(self, rows: DataFrame, time: str) -> DataFrame:
        """Return the rows rejected by the filter, the exact complement of `passed`."""
        return self._sieve.held_back(self._sliced(rows, time)).drop("slice")

    def _sliced(self, rows: DataFrame, time: str) -> DataFrame:
        return rows.withColumn("slice", time_bucket(F.col(time), self._width))


def _day_partition(time_column: str) -> Column:
    return time_bucket(F.col(time_column), _DAY)


def _to_epoch_days(days: Iterable[date]) -> set[int]:
    return {(day - _EPOCH).days for day in days}


def _offset_dates(days: Iterable[date], *offsets: int) -> set[date]:
    return {day + offset * _DAY for day in days for offset in offsets}
