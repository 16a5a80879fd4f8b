"""Utilities for building DataFrames and running Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of log entries, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def build_date_spine(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per date from the column's minimum to its maximum, inclusive."""
    range_df = rows.agg(F.sequence(F.min(column), F.max(column)).alias("dates"))
    return range_df.select(F.explode("dates").alias(column))


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date | None]:
    """Return sorted distinct dates, null first. Low cardinality makes them safe to collect."""
    dates = [row[0] for row in rows.select(column).distinct().collect()]
    return sorted(dates, key=lambda day: day or date.min)


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Build an IN predicate on a date column that also matches nulls if `dates` contains None."""
    dates = set(dates)
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(dates - {None})
    )
    condition = f"{column} IN ({date_literals})" if date_literals else "false"
    return F.expr(f"{condition} OR {column} IS NULL" if None in dates else condition)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Blocks lost to an executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs, and wait for all even if one fails."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def unpivot_values(
    key_column: str, values: Mapping[Any, Mapping[str, Column]]
) -> Column:
    """Unpivot `values` into one row per key, with the key in `key_column` plus its columns."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(key).alias(key_column),
                    *(col.alias(name) for name, col in cols.items()),
                )
                for key, cols in values.items()
            )
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated exactly once per row.

    Catalyst inlines ordinary expressions into every filter that references them. For parsing
    expressions, this repeats the work and the generated code exceeds the JVM's compilation limit.
    A generator acts as an optimization barrier, even if it yields a single value.
    """
    return F.explode(F.array(expr))
