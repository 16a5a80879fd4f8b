"""Raw data profiling: nulls, null placeholders, duplicates and cardinality."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE, Dataset
from daybook.frames import unpivot_values
from daybook.functions.values import MISSING_TOKENS
from daybook.operators.cleaning import (
    COPY_COUNT,
    deduplicate_with_counts,
    parse_columns,
)

log = logging.getLogger(__name__)

# 2**14 HyperLogLog registers keep the standard error of a distinct count below one percent.
SKETCH_BITS = 14


def profile_columns(df: DataFrame, name: str = "rows") -> DataFrame:
    """Return per-column null counts with total and duplicate row counts, and log the schema."""
    log.info(
        "columns of %s: %s", name, ", ".join(" ".join(column) for column in df.dtypes)
    )

    def count_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(COPY_COUNT))), F.lit(0))

    totals = deduplicate_with_counts(df).agg(
        count_rows(F.lit(True)).alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.array(*(count_rows(F.isnull(column)) for column in df.columns)).alias(
            "nulls"
        ),
    )
    column_stats = {
        column: {
            "n_rows": totals["n_rows"],
            "n_null": totals["nulls"][index],
            "n_non_null": totals["n_rows"] - totals["nulls"][index],
            "n_duplicate_rows": totals["n_rows"] - totals["n_distinct"],
        }
        for index, column in enumerate(df.columns)
    }
    return totals.select(unpivot_values("column_name", column_stats))


def explore(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile a dataset across all ingest dates, leaving its timestamps unparsed."""
    return profile_columns(
        parse_columns(delivered.drop(INGEST_DATE), dataset.as_text("timestamp")),
        dataset.name,
    )


def count_null_placeholders(delivered: DataFrame) -> DataFrame:
    """Count each null placeholder per string column, reporting actual nulls as `(null)`."""
    string_columns = [name for name, dtype in delivered.dtypes if dtype == "string"]
    return (
        delivered.unpivot([], string_columns, "column_name", "token")
        .filter(F.isnull("token") | F.col("token").isin(*MISSING_TOKENS))
        .groupBy("column_name", F.coalesce("token", F.lit("(null)")).alias("token"))
        .agg(F.count("*").alias("n_rows"))
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows that are duplicated within or across deliveries."""
    return (
        deduplicate_with_counts(df)
        .groupBy(*df.drop(INGEST_DATE).columns)
        .agg(
            F.sum(COPY_COUNT).alias("n_copies"),
            F.count("*").alias("n_deliveries"),
            F.min(INGEST_DATE).alias("first_date"),
            F.max(INGEST_DATE).alias("last_date"),
        )
        .filter(F.col("n_copies") > 1)
    )


def column_cardinalities(delivered: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the non-null count and approximate distinct count per delivery and column."""

    def build_metrics(name: str) -> Column:
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))
        return F.struct(
            F.count(name).alias("n_non_null"), estimate.alias("approx_distinct")
        )

    return (
        parse_columns(delivered, dataset)
        .groupBy(INGEST_DATE)
        .agg(*(build_metrics(name).alias(name) for name in dataset.columns))
        .unpivot(INGEST_DATE, dataset.columns, "column_name", "measures")
        .select(INGEST_DATE, "column_name", "measures.*")
    )
