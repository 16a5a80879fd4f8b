"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.scratch import materialize


def to_valid_utf8(column_name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as valid UTF-8, the types that the operators expect."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
    )


def null_safe_join_key(column: Column | str) -> Column:
    """Wrap a column in a struct named `key` so that nulls match each other in joins."""
    return F.struct(
        (F.col(column) if isinstance(column, str) else column).alias("value")
    ).alias("key")


def wrap_with_join_key(df: DataFrame, key: Column | str) -> DataFrame:
    """Select a null-safe join key and nest all columns in a `row` struct to avoid name collisions."""
    return df.select(null_safe_join_key(key), F.struct("*").alias("row"))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return _join_by_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    return _join_by_id(docs, ids, "left_anti")


def _join_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    join_keys = ids.select(null_safe_join_key(doc_id)).distinct()
    return lookup_join(
        wrap_with_join_key(docs, doc_id), join_keys, ["key"], how
    ).select("row.*")
