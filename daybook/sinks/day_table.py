"""Date-partitioned Parquet tables."""

from __future__ import annotations

import itertools
import math
import secrets
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE
from daybook.filesystem import list_date_partitions
from daybook.frames import (
    cached,
    create_local_df,
    get_shuffle_partitions,
    is_in_dates,
    union_all,
)
from daybook.operators.joins import BloomFilter

# Files with at least this many rows are large enough that merging them isn't worth a shuffle.
ROWS_PER_FILE = 250_000
# Date partitions with at most this many rows aren't worth splitting across tasks.
UNSPLIT_ROWS = 50_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def build_partition_writer(
    rows: DataFrame, day_column: str, mode: str = "overwrite"
) -> DataFrameWriter:
    """Build a writer that appends to or overwrites only the partitions present in `rows`.

    Spark stages the files and commits them only after all tasks have finished.
    """
    # Appends share a staging directory unless their attempt IDs differ. A random ID prevents this
    # commit from also publishing files left behind by a killed append.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    writer = rows.write.partitionBy(day_column).mode(mode)
    return writer.options(partitionOverwriteMode="dynamic", **attempt_options)


def repartition_by_day(
    rows: DataFrame, day_column: str, n_files: Mapping[date | None, int]
) -> DataFrame:
    """Filter to the dates in `n_files` and repartition to at most `n_files[day]` files each."""
    offsets = itertools.accumulate(n_files.values(), initial=0)
    schema = "__day date, __first int, __files int"
    allocation_df = F.broadcast(
        create_local_df(
            rows.sparkSession, zip(n_files, offsets, n_files.values()), schema
        )
    )
    partition_id = F.col("__first") + F.pmod(F.hash(*rows.columns), "__files")
    return (
        rows.filter(is_in_dates(day_column, n_files))
        .join(allocation_df, F.col(day_column).eqNullSafe(F.col("__day")))
        .repartitionById(
            min(sum(n_files.values()), get_shuffle_partitions(rows.sparkSession)),
            partition_id,
        )
        .select(*rows.columns)
    )


class DatePartitionedTable:
    """A table at `<path>/<day_column>=YYYY-MM-DD/`. `schema` is DDL and includes `day_column`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str = INGEST_DATE
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column

    def days(self) -> list[date | None]:
        """List the partition dates; None represents the null partition."""
        return list(self._folders())

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the declared columns for `days` (default: all), pruning before files are listed."""
        return self._read(days, all_columns=False)

    def read_all_columns(
        self, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read all columns, including extra source columns. Schema merging reads every footer."""
        return self._read(days, all_columns=True)

    def files(self) -> DataFrame:
        """Return the partition date and size in bytes (`length`) of every data file."""
        if not (partition_paths := list(self._folders().values())):
            return create_local_df(
                self.spark, [], f"{self.day_column} date, length bigint"
            )
        schema = f"{_FILE_SCHEMA}, {self.day_column} date"
        files_df = self.spark.read.load(
            partition_paths, "binaryFile", schema, basePath=self.path
        )
        return files_df.select(self.day_column, "length")

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the partitions in `rows`. Small ones get one file and large ones are split."""
        self.replace_placed_days(rows.hint("rebalance", self.day_column))

    def replace_placed_days(self, rows: DataFrame) -> None:
        """Like `replace_days`, for rows that are already partitioned and sorted for writing."""
        self._save(rows, "overwrite")

    def replace_counted_days(self, rows: DataFrame, counts: Mapping[date, int]) -> None:
        """Overwrite only the partitions in `counts`, which maps each date to its row count."""
        nonzero_counts = {day: n_rows for day, n_rows in counts.items() if n_rows}
        self.empty_days(counts.keys() - nonzero_counts.keys())
        if nonzero_counts:
            self.replace_placed_days(self._placed(rows, nonzero_counts))

    def empty_days(self, days: Collection[date]) -> None:
        """Truncate the partitions for `days`, skipping any that don't exist."""
        for day in set(days).intersection(self.days() if days else ()):
            # An empty partitioned write produces no data files, so this works for any table format.
            empty_writer = self._no_rows().write.partitionBy(self.day_column)
            empty_writer.parquet(
                f"{self.path}/{self.day_column}={day}", mode="overwrite"
            )

    def append(self, rows: DataFrame) -> None:
        self._save(rows, "append")

    def insert_missing(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> dict[date | None, int]:
        """Insert one row per key not yet in its partition and return input row counts by date.

        Key comparison is null-safe. Rows are deduplicated by taking the minimum of each non-key
        column. Only partitions that gain rows get new files. The insert is idempotent, so an
        interrupted write can safely be retried.
        """
        keys = [*keys, self.day_column]
        non_key_aggs = [
            F.min(name).alias(name) for name in rows.columns if name not in keys
        ]
        with cached(rows):
            counts = dict(rows.groupBy(self.day_column).count().collect())
            if not counts:
                return counts
            flagged_dfs = [rows.withColumn("__stored", F.lit(False))]
            if existing_days := counts.keys() & set(self.days()):
                # Prefilter so that a few late-arriving rows don't shuffle entire large partitions.
                late_df = rows.filter(is_in_dates(self.day_column, existing_days))
                bloom_filter = BloomFilter(
                    late_df, keys, sum(map(counts.get, existing_days))
                )
                existing_df = bloom_filter.passed(self.read(existing_days))
                flagged_dfs.append(
                    existing_df.select(*keys, F.lit(True).alias("__stored"))
                )
            missing_df = (
                union_all(flagged_dfs)
                .groupBy(*keys)
                .agg(F.bool_or("__stored").alias("__stored"), *non_key_aggs)
                .filter("NOT __stored")
                .select(*rows.columns)
            )
            self.append(self._placed(missing_df, counts))
        return counts

    def _placed(self, rows: DataFrame, counts: Mapping[date | None, int]) -> DataFrame:
        """Filter to the dates in `counts` and repartition as needed to avoid small files.

        Dates with at least `ROWS_PER_FILE` rows per task keep their current partitioning. The
        others are shuffled to a number of tasks proportional to their share of the rows.
        """
        n_partitions = get_shuffle_partitions(self.spark)
        small_day_counts = {
            day: n for day, n in counts.items() if n < ROWS_PER_FILE * n_partitions
        }
        large_days_df = rows.filter(
            is_in_dates(self.day_column, counts.keys() - small_day_counts.keys())
        )
        if not small_day_counts:
            return large_days_df
        rows_per_file = max(sum(small_day_counts.values()) / n_partitions, UNSPLIT_ROWS)
        n_files = {
            day: math.ceil(n_rows / rows_per_file)
            for day, n_rows in small_day_counts.items()
        }
        return repartition_by_day(rows, self.day_column, n_files).union(large_days_df)

    def _read(
        self, days: Collection[date | None] | None, all_columns: bool
    ) -> DataFrame:
        partition_paths = [
            path for day, path in self._folders().items() if days is None or day in days
        ]
        return (
            self._load(partition_paths, all_columns)
            if partition_paths
            else self._no_rows()
        )

    def _save(self, rows: DataFrame, mode: str) -> None:
        build_partition_writer(rows, self.day_column, mode).parquet(self.path)

    def _load(self, partition_paths: list[str], all_columns: bool) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if not all_columns:
            return reader.schema(self.schema).parquet(*partition_paths)
        day = F.col(self.day_column).cast("date")
        return reader.parquet(*partition_paths, mergeSchema=True).withColumn(
            self.day_column, day
        )

    def _folders(self) -> dict[date | None, str]:
        return list_date_partitions(self.spark, self.path, self.day_column)

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)
