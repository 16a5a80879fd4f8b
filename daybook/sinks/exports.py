"""Exports for consumers outside Spark: daily CSV partitions, fixed-size chunks and text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.filesystem import FileSystem, escape_glob
from daybook.functions.times import format_utc
from daybook.operators.joins import join_with_known_size
from daybook.operators.ordered import with_exclusive_prefix_sum
from daybook.scratch import materialize
from daybook.sinks.csv_table import CSV_OPTIONS, CsvDatePartitionedTable
from daybook.sinks.day_table import build_partition_writer
from daybook.sinks.logs import AlertLog, RunLog

CHUNK_ROWS = 50_000


def write_daily_csv(df: DataFrame, path: str) -> CsvDatePartitionedTable:
    """Write CSV partitioned by `ingest_date`, overwriting only the partitions present in `df`."""
    table = CsvDatePartitionedTable(
        df.sparkSession, path, df.schema.toNullable().toDDL()
    )
    table.replace_days(df)
    return table


def write_chunks(df: DataFrame, path: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Copy a Parquet table to partitions `chunk_no=1`, 2... of `chunk_rows` rows and read it back.

    A row's global index is its index within its file plus the row count of all preceding files.
    This avoids sorting or shuffling the rows and is deterministic across task retries. A rerun
    overwrites the chunks and truncates any that are no longer needed.
    """
    indexed_df = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__index"),
    )
    row_counts_df = indexed_df.groupBy("__file").count()
    offsets_df = with_exclusive_prefix_sum(
        row_counts_df, ["__file"], F.col("count"), "__offset"
    )
    file_offsets = materialize(
        offsets_df.withColumnRenamed("count", "__rows"), total=F.sum("__rows")
    )
    chunk_no = (
        F.call_function("div", F.col("__offset") + F.col("__index"), F.lit(chunk_rows))
        + 1
    )
    joined_df = join_with_known_size(
        indexed_df, file_offsets.rows, ["__file"], "inner", file_offsets.n_bytes
    )
    chunked_df = joined_df.select(*df.columns, chunk_no.alias("chunk_no"))
    build_partition_writer(chunked_df, "chunk_no").parquet(path)

    n_chunks = -(-(file_offsets.metrics["total"] or 0) // chunk_rows)
    for name in FileSystem(df.sparkSession, path).names(path):
        partition_column, _, partition_value = name.partition("=")
        if partition_column == "chunk_no" and int(partition_value) > n_chunks:
            chunked_df.limit(0).write.parquet(
                f"{path}/{name}", "overwrite", partitionBy="chunk_no"
            )
    return df.sparkSession.read.schema(chunked_df.schema).parquet(escape_glob(path))


def write_run_log_csv(run_log: RunLog, path: str) -> None:
    """Write the run log, oldest entry first, as CSV. `path` must not exist yet."""
    entries_df = run_log.read().orderBy("logged_at", "run_date", "dataset")
    formatted_df = entries_df.withColumn("timestamp", format_utc(F.col("logged_at")))
    formatted_df.drop("logged_at", "run_date").write.options(**CSV_OPTIONS).csv(path)


def write_alert_text(alert_log: AlertLog, path: str) -> None:
    """Write the alert log, oldest line first, as plain text. `path` must not exist yet."""
    alert_log.read().orderBy("segment", "line_no").select("line_text").write.text(path)
