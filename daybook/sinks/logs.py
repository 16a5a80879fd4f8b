"""Append-only run, task and alert logs.

Each append writes a new segment directory so that loads can log concurrently. Spark jobs that
append to the same path share a staging directory, which the first job to finish deletes.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.filesystem import FileSystem, escape_glob
from daybook.frames import create_local_df, union_all

log = logging.getLogger(__name__)

# Loads without validation log SUCCESS; validated ones log PASS or FAIL.
SUCCESS, PASS, FAIL = "success", "PASS", "FAIL"

DAG_ID = "daily_etl"


class LogEntry(NamedTuple):
    dataset: str
    rows_in: int
    rows_out: int
    validation_status: str
    logged_at: datetime
    run_date: date


class Alert(NamedTuple):
    run_date: date
    task: str
    reason: str

    @property
    def message(self) -> str:
        return f"DAG={DAG_ID}, Task={self.task} failed: {self.reason}"


class _AppendOnlyTable:
    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all segments, or return an empty DataFrame if nothing has been appended."""
        if not FileSystem(self._spark, self.path).exists(self.path):
            return create_local_df(self._spark, [], self.schema)
        reader = self._spark.read.schema(self.schema)
        return reader.parquet(escape_glob(self.path), recursiveFileLookup=True)

    def _write(self, df: DataFrame, segment: str) -> None:
        empty_df = create_local_df(self._spark, [], self.schema)
        union_all([empty_df, df]).select(*empty_df.columns).write.parquet(
            f"{self.path}/{segment}"
        )

    def import_once(self, df: DataFrame, source: str) -> None:
        """Import history as a segment that sorts first, unless `source` was already imported."""
        segment = f"0-{hashlib.sha256(source.encode()).hexdigest()[:32]}"
        fs = FileSystem(self._spark, self.path)
        staging_name = f"_{uuid.uuid4().hex}"
        if not fs.exists(f"{self.path}/{segment}"):
            self._write(df.withColumn("segment", F.lit(segment)), staging_name)
            fs.rename(f"{self.path}/{staging_name}", f"{self.path}/{segment}")


class RunLog(_AppendOnlyTable):
    """A log with one row per load. `run_date` is the date loaded, or null for imported history."""

    schema = (
        "dataset string, rows_in bigint, rows_out bigint, validation_status string,"
        " logged_at timestamp, run_date date"
    )

    def append(self, entries: Sequence[LogEntry]) -> None:
        """Append entries as a single file so that they become visible atomically."""
        if entries:
            self.append_rows(
                create_local_df(self._spark, entries, self.schema).coalesce(1)
            )

    def append_rows(self, df: DataFrame) -> None:
        self._write(df, _new_segment_name())


class AlertLog(_AppendOnlyTable):
    """Alert lines ordered by (segment, line_no). `run_date` is null for imported lines."""

    schema = "segment string, line_no bigint, line_text string, run_date date"

    def append(self, alerts: Sequence[Alert]) -> str | None:
        """Append alerts as `YYYY-MM-DD HH:MM:SS | message` in UTC and return the segment name."""
        lines = []
        for alert in alerts:
            log.error("alert for %s: %s", alert.run_date, alert.message)
            for line_text in _format_alert_line(alert).split("\n"):
                lines.append((None, len(lines) + 1, line_text, alert.run_date))
        if not lines:
            return None
        return self._append_lines(
            create_local_df(self._spark, lines, self.schema).coalesce(1)
        )

    def append_failures(self, task: str, failures_df: DataFrame) -> str:
        """Append an alert per (line_no, run_date, reason) row without collecting to the driver."""
        line_text = F.concat(
            F.lit(_format_alert_line(Alert(date.min, task, ""))), "reason"
        )
        return self._append_lines(failures_df.withColumn("line_text", line_text))

    def _append_lines(self, lines_df: DataFrame) -> str:
        segment = _new_segment_name()
        self._write(lines_df.withColumn("segment", F.lit(segment)), segment)
        return segment


class TaskLog(_AppendOnlyTable):
    """A log of the final state of each task in each validation-gated run."""

    schema = "run_date date, task string, state string, rows_written bigint, logged_at timestamp"

    def append(self, states: Sequence[tuple], logged_at: datetime) -> None:
        df = create_local_df(
            self._spark, [(*state, logged_at) for state in states], self.schema
        )
        self._write(df.coalesce(1), _new_segment_name())


def _format_alert_line(alert: Alert) -> str:
    return f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S} | {alert.message}"


def _new_segment_name() -> str:
    """Generate a unique segment name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
