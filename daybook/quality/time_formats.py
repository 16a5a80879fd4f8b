"""Detection, format inference and parsing for non-standard timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE, Dataset
from daybook.frames import evaluate_once
from daybook.functions.times import parse_time, utc_date
from daybook.functions.values import null_if_missing
from daybook.functions.written_times import (
    DAY_FIRST,
    EPOCH_DIGITS,
    parse_epoch_time,
    with_parsed_times,
)
from daybook.operators.joins import broadcast_join_daily
from daybook.scratch import materialize


def recover_times(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows per timestamp string that fails standard parsing, and try fallback formats."""
    text = F.col("time_text")
    day_first_pattern = r"\A(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d:\d\d)\z"
    candidates = {
        "epoch_seconds": parse_epoch_time(text, EPOCH_DIGITS["epoch_seconds"]),
        "epoch_millis": parse_epoch_time(text, EPOCH_DIGITS["epoch_millis"]),
        "day_first": parse_time(F.col("reordered")),
    }
    matched_format = _first_matching_name(
        {name: parsed.isNotNull() for name, parsed in candidates.items()}
    )
    return (
        delivered.select(null_if_missing(F.col(dataset.time_column)).alias("time_text"))
        .withColumn("standard", evaluate_once(parse_time(text)))
        .filter(text.isNotNull() & F.isnull("standard"))
        .groupBy(text)
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "reordered", F.regexp_replace(text, day_first_pattern, "$3-$2-$1$4")
        )
        .select(
            text,
            F.coalesce(matched_format, F.lit("unknown")).alias("time_form"),
            F.coalesce(*candidates.values()).alias("recovered_time"),
            "n_rows",
        )
    )


def guess_times(
    delivered: DataFrame,
    column: str,
    delivery_keys: Sequence[str] = (INGEST_DATE,),
    strict: bool = False,
) -> DataFrame:
    """Add `parsed_time`, its inferred `time_format`, and the delivery's most common format.

    Most formats can be identified from a single value. Ambiguous dates such as `03/04/2024` are
    resolved per delivery (grouped by `delivery_keys`), using the day/month order that parses more
    values. The result is therefore independent of row order, and a delivery may mix formats.

    If `strict`, values must match their format exactly and ties resolve to month-first. Otherwise
    parsing is lenient and ties resolve to the order that yields dates closer to `ingest_date`.
    """
    parsed = materialize(with_parsed_times(delivered, column, strict)).rows
    use_day_first = F.isnotnull("__day_first") & (
        F.col("__prefers_day") | F.isnull("__time")
    )
    row_format = F.when(use_day_first, DAY_FIRST).when(
        F.isnotnull("__time"), F.col("__format")
    )
    return broadcast_join_daily(
        parsed, _conventions(parsed, delivery_keys, strict), *delivery_keys
    ).select(
        *delivered.columns,
        F.when(use_day_first, F.col("__day_first"))
        .otherwise(F.col("__time"))
        .alias("parsed_time"),
        row_format.alias("time_format"),
        "delivery_format",
    )


def with_inferred_timestamps(
    delivered: DataFrame, dataset: Dataset, strict: bool = False
) -> DataFrame:
    """Replace the dataset's time column with timestamps from `guess_times`, ready for loading."""
    time_column = dataset.time_column
    other_cols = F.struct(*delivered.drop(time_column, INGEST_DATE).columns).alias(
        "others"
    )
    inferred = guess_times(
        delivered.select(other_cols, time_column, INGEST_DATE),
        time_column,
        strict=strict,
    )
    parsed = inferred.select(
        "others.*", F.col("parsed_time").alias(time_column), INGEST_DATE
    )
    return parsed.select(*delivered.columns)


def _conventions(
    parsed: DataFrame, delivery_keys: Sequence[str], strict: bool
) -> DataFrame:
    """Infer each delivery's day/month order (`__prefers_day`) and its `delivery_format`."""

    def score_candidate(time_column: str) -> Column:
        distance = (
            F.lit(0)
            if strict
            else F.abs(F.datediff(INGEST_DATE, utc_date(F.col(time_column))))
        )
        return F.struct(
            F.count(time_column).alias("n_read"), (-F.sum(distance)).alias("nearness")
        )

    prefers_day_first = F.col("swapped") > F.col("straight")
    n_parsed = F.greatest("straight.n_read", "swapped.n_read")
    format_name = F.when(prefers_day_first, DAY_FIRST).otherwise(F.col("__format"))
    return (
        parsed.groupBy(*delivery_keys, "__format")
        .agg(
            score_candidate("__time").alias("straight"),
            score_candidate("__day_first").alias("swapped"),
        )
        .filter(n_parsed > 0)
        .groupBy(*delivery_keys)
        .agg(
            F.bool_or(prefers_day_first).alias("__prefers_day"),
            F.min_by(format_name, F.struct(-n_parsed, format_name)).alias(
                "delivery_format"
            ),
        )
    )


def _first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
