"""Checks for suspicious or missing payments. All expect the current version of each transaction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from daybook.functions.urls import is_order_confirmation
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import PART, CarryAggregate, as_of_join, in_parts
from daybook.operators.quantiles import exact_quantiles
from daybook.scratch import materialize

_GAPS_PER_SLICE = 20
_ORDER_SLICE = timedelta(hours=1)


def double_charges(
    transactions: DataFrame, gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return transactions that follow one with the same user, amount and currency within `gap`.

    The window covers one time bucket rather than a user's full history. Rows near the end of a
    bucket are replicated into the next, only as predecessors. Skewed buckets are subpartitioned.
    """
    bucket_size = max(gap, timedelta(seconds=1)) * _GAPS_PER_SLICE
    txn_time = F.col("txn_time")
    event_bucket = time_bucket(txn_time, bucket_size)
    last_bucket = time_bucket(shift_timestamp(txn_time, gap), bucket_size)
    keys = ["user_id", "amount", "currency", "slice"]
    order_by = ["txn_time", "transaction_id"]
    bucketed = (
        transactions.dropna(subset=["user_id", "amount", "currency", "txn_time"])
        .withColumn("currency", F.upper("currency"))
        .withColumn("slice", F.explode(F.sequence(event_bucket, last_bucket)))
        .select(*keys, *order_by)
    )
    charge = F.struct(*order_by)
    window = Window.partitionBy(*keys, PART).orderBy(*order_by)
    return (
        in_parts(bucketed, keys, order_by, carried_in=CarryAggregate(F.max, charge))
        .withColumn("previous", F.coalesce(F.lag(charge).over(window), "carried_in"))
        .withColumn("gap", micros_between(F.col("previous.txn_time"), txn_time))
        .filter((F.col("slice") == event_bucket) & (F.col("gap") <= to_micros(gap)))
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_id"),
            "user_id",
            "amount",
            "currency",
            (F.col("gap") / 1e6).alias("gap_seconds"),
        )
    )


def find_amount_outliers(
    transactions: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return transactions whose amount exceeds Q3 + `iqr_multiplier` * IQR for their currency."""
    amounts = materialize(
        transactions.filter((F.col("amount") > 0) & F.isnotnull("currency")).select(
            "transaction_id", F.upper("currency").alias("currency"), "amount"
        )
    ).rows
    quartiles = exact_quantiles(
        amounts, ["currency"], "amount", {"q1": 0.25, "q3": 0.75}
    )
    q1, q3 = F.col("q1"), F.col("q3")
    return (
        lookup_join(amounts, quartiles, ["currency"], "inner")
        .filter(F.col("amount") > q3 + iqr_multiplier * (q3 - q1))
        .select(*amounts.columns, q1, q3)
    )


def find_unpaid_orders(
    clicks: DataFrame,
    transactions: DataFrame,
    tolerance: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return order confirmations with no payment by the same user within `tolerance`.

    Expects deduplicated clicks.
    """
    orders = clicks.filter(is_order_confirmation(F.col("page_url"))).dropna(
        subset=["user_id", "click_time"]
    )
    joined = as_of_join(
        orders.withColumn("deadline", shift_timestamp(F.col("click_time"), tolerance)),
        transactions.select("user_id", "txn_time").distinct(),
        ["user_id"],
        "deadline",
        "txn_time",
        lambda timestamp: time_bucket(timestamp, _ORDER_SLICE),
    )
    is_too_early = F.col("txn_time") < shift_timestamp(F.col("click_time"), -tolerance)
    return joined.filter(F.isnull("txn_time") | is_too_early).select(*clicks.columns)
