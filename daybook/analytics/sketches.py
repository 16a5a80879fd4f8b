"""Single-pass approximate aggregations that shuffle only bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.frames import unpivot_values
from daybook.functions.times import week_start
from daybook.quality.profiles import SKETCH_BITS

USER_SKETCHES_SCHEMA = "users binary, day date"

_QUANTILE_ACCURACY = 10_000
# Merge per-task sketches into this many groups first, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per day from (user_id, day) rows."""
    return activity.groupBy("day").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month by merging the daily sketches."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = unpivot_values(
        "grain", {grain: {"period_start": s} for grain, s in period_starts.items()}
    )
    return (
        sketches.select(periods, "users")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def estimate_usd_quantiles(
    converted_txns: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of USD amounts per currency, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "amount_in_usd", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    cols_by_percentile = {
        percentile: {"n_rows": F.col("n_rows"), "usd_value": F.col("values")[index]}
        for index, percentile in enumerate(percentiles)
    }
    return (
        converted_txns.filter(F.isnotnull("amount_in_usd"))
        .groupBy(F.upper("currency").alias("currency"))
        .agg(F.count("*").alias("n_rows"), quantiles.alias("values"))
        .select("currency", unpivot_values("pct", cols_by_percentile))
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], support: float = 0.002
) -> DataFrame:
    """For each key, find values that make up at least a `support` fraction of its non-null rows.

    False positives are possible for frequencies above `support / 2`. The frequent-items sketch's
    error is at most 3.5 / size as a fraction of rows, so it is sized to stay under `support / 4`.
    """
    max_items_tracked = math.ceil(16 / support)
    k = math.ceil(2 / support)
    key_value = F.col("key_value")
    unpivoted_keys = unpivot_values(
        "key_name",
        {name: {"key_value": col.cast("string")} for name, col in keys.items()},
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", key_value, F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        df.select(
            unpivoted_keys,
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group"),
        )
        .filter(key_value.isNotNull())
        .groupBy("key_name", "group")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .groupBy("key_name")
        .agg(F.sum("n_rows").alias("n_rows"), merged.alias("sketch"))
        .select("key_name", "n_rows", F.inline(top_k).alias("key_value", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("n_rows") * (0.75 * support))
        .drop("n_rows")
    )
