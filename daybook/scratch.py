"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and has a known size. Each table
is written to its own temporary directory, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from daybook.filesystem import TemporaryFolder, escape_glob

SLOT_BYTES = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty directory, shared by all executors, that lasts until application exit."""
    return TemporaryFolder(spark, _shared_root(spark), "daybook")


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]
    folder: TemporaryFolder

    def discard(self) -> None:
        """Delete the table's files without waiting for the application to exit."""
        self.folder.discard()


def materialize(
    rows: DataFrame, compression: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Write `rows` to Parquet, observing the row count, uncompressed size and any `metrics`."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder.path}/rows"
    row_size_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    rows.observe(
        observation,
        F.expr("count(*) AS n_rows"),
        F.expr(f"sum({row_size_sql}) AS n_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).write.parquet(path, compression=compression)
    observed = observation.get
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(path))
    return MaterializedTable(
        materialized_df, observed["n_rows"], observed["n_bytes"] or 0, observed, folder
    )


def materialize_and_free_shuffles(
    rows: DataFrame, **metrics: Column
) -> MaterializedTable:
    """Like `materialize`, but clean up shuffle files immediately instead of waiting for GC."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write `rows` as a bucketed table, co-partitioned with `repartition(n_buckets, key)`.

    Bucketing requires a catalog table, so one is registered until its files have been resolved.
    """
    spark = rows.sparkSession
    table_name = f"daybook_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark).path}/rows"
    writer = rows.write.bucketBy(n_buckets, key).option("__globPaths__", False)
    try:
        writer.saveAsTable(table_name, "parquet", path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return context.getCheckpointDir()


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    terms = [str(SLOT_BYTES)]
    if isinstance(kind, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({value}), 0)")
    elif isinstance(kind, StructType):
        terms += (
            _size_in_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    elif isinstance(kind, ArrayType):
        item_size_sql = _size_in_bytes_sql("item", kind.elementType)
        terms.append(
            f"coalesce(aggregate({value}, 0, (total, item) -> total + {item_size_sql}), 0)"
        )
    return " + ".join(terms)
