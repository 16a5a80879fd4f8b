"""Readers for run logs and alert logs stored as text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.filesystem import escape_glob
from daybook.functions.times import parse_time
from daybook.operators.ordered import merge_continuation_lines, with_row_number

_ALERT_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| "
_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_ALERT_PREFIX_LENGTH = len("YYYY-MM-DD HH:MM:SS | ")
_TASK_FAILURE_PATTERN = r"(?sU)\ADAG=([^\s,]++), Task=([^\s,]++) failed: (.*+)"


def read_run_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a run log from a CSV file with a header, leaving timestamps as strings."""
    schema = (
        "dataset string, rows_in bigint, rows_out bigint, validation_status string,"
        " logged_at string"
    )
    return spark.read.csv(escape_glob(path), schema=schema, header=True)


def normalize_run_log(entries: DataFrame) -> DataFrame:
    """Normalize entries from the two log writers: parse timestamps and map `success` to `PASS`."""
    return entries.withColumn("logged_at", parse_time(F.col("logged_at"))).replace(
        "success", "PASS", "validation_status"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory's files in name order, as (line_no, line_text)."""
    lines = spark.read.text(escape_glob(path)).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    order_by = ["file_path", "file_block_start", "place"]
    return with_row_number(lines, [], order_by, "line_no").select(
        "line_no", "line_text"
    )


def parse_alerts(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse (line_no, line_text) rows into one row per alert. `keys` identify separate logs.

    A line starting with a timestamp and a pipe begins an alert; all others are continuation lines.
    Task failure messages are also parsed into `dag_id`, `task` and `error_text`.
    """
    text = F.col("line_text")
    message = F.col("message")

    def extract_group(group: int) -> Column:
        return F.when(
            message.rlike(_TASK_FAILURE_PATTERN),
            F.regexp_extract(message, _TASK_FAILURE_PATTERN, group),
        )

    return (
        merge_continuation_lines(lines, keys, text.rlike(_ALERT_PREFIX_PATTERN))
        .select(
            *keys,
            "line_no",
            parse_time(F.left(text, F.lit(_TIMESTAMP_LENGTH))).alias("alert_time"),
            F.substr(text, F.lit(_ALERT_PREFIX_LENGTH + 1)).alias("message"),
        )
        .withColumns(
            {
                "dag_id": extract_group(1),
                "task": extract_group(2),
                "error_text": extract_group(3),
            }
        )
    )
