"""Type parsing and deduplication of raw rows."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import (
    CLICKSTREAM,
    COLUMNS_SENT,
    INGEST_DATE,
    TRANSACTIONS,
    Dataset,
)
from daybook.frames import evaluate_once
from daybook.functions.names import is_working, standardize_names
from daybook.functions.times import parse_time
from daybook.functions.values import null_if_missing, parse_amount, parse_id

COPY_COUNT = "__copies"

# Sort key for versions of a transaction ID. The row that sorts highest is the latest.
VERSION_ORDER = (INGEST_DATE, "txn_time", "amount", "currency", "user_id")

_PARSERS = {
    "bigint": parse_id,
    "double": parse_amount,
    "string": null_if_missing,
    "timestamp": lambda text: evaluate_once(parse_time(text)),
}


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Convert column names to snake_case."""
    return df.toDF(*standardize_names(df.columns))


def parse_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse string columns to their types in `dataset`; missing and malformed values become null.

    Columns outside the dataset's schema stay strings, and columns missing from `df` are not added.
    Timestamps are parsed even if unused downstream, so drop them first if they aren't needed.
    """
    return df.select(
        *(
            (
                _build_parse_expr(name, dataset.types.get(name, dtype))
                if dtype == "string" and not is_working(name)
                else name
            )
            for name, dtype in df.dtypes
        )
    )


@lru_cache
def _build_parse_expr(name: str, kind: str) -> Column:
    """Build the expression that parses column `name` as SQL type `kind`.

    Cached because building it takes many JVM calls and every batch needs it.
    """
    return _PARSERS[kind](F.col(name)).alias(name)


def source_has_column(df: DataFrame, name: str) -> Column:
    """Return whether each row's source delivery included the column.

    The derived `amount_in_usd` requires both `amount` and `currency`.
    """
    if name not in df.columns or COLUMNS_SENT not in df.columns:
        return F.lit(name in df.columns)
    if name == "amount_in_usd":
        return source_has_column(df, "amount") & source_has_column(df, "currency")
    return F.array_contains(COLUMNS_SENT, name)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts.

    Duplicates are aggregated before the shuffle, so a row repeated millions of times causes no skew.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPY_COUNT))


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Deduplicate clicks across all deliveries."""
    return clicks.select(*CLICKSTREAM.columns).distinct()


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction."""
    by_id = transactions.filter(F.isnotnull("transaction_id")).groupBy("transaction_id")
    latest_df = by_id.agg(F.max(F.struct(*VERSION_ORDER)).alias("newest"))
    return latest_df.select("*", "newest.*").select(*TRANSACTIONS.columns, INGEST_DATE)


def build_transaction_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its ingest date until the next's.

    Rows are first reduced to the latest per ID and ingest date, so each window partition holds at
    most one row per day.
    """
    version_window = Window.partitionBy("transaction_id").orderBy(INGEST_DATE)
    fields = F.col("fields")
    return (
        transactions.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id", INGEST_DATE)
        .agg(F.max(F.struct(*VERSION_ORDER[1:])).alias("fields"))
        .withColumn("unchanged", fields.eqNullSafe(F.lag(fields).over(version_window)))
        .filter(~F.col("unchanged"))
        .select(
            "transaction_id",
            F.row_number().over(version_window).alias("version_no"),
            *(fields[name].alias(name) for name in TRANSACTIONS.columns[1:]),
            F.col(INGEST_DATE).alias("valid_from"),
            F.lead(INGEST_DATE).over(version_window).alias("valid_to"),
        )
    )
