"""Compaction of the small files that appends leave in date partitions. Rows are unchanged.

Spark overwrites a partition by deleting its directory and then renaming a staged one, so a crash
in between would lose data. Partitions are backed up first, and the next run restores missing rows.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.filesystem import FileSystem, UniqueFolder
from daybook.sinks.day_table import DatePartitionedTable, repartition_by_day

TARGET_BYTES = 128 * 2**20

_COPIES = "_compaction"
_COMPLETE = "_complete"
_SETTLED = "_settled"


def get_partition_sizes(table: DatePartitionedTable) -> DataFrame:
    """Return `n_files` and `n_bytes` for each partition without opening any data files."""
    size_aggs = F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    return table.files().groupBy(table.day_column).agg(*size_aggs)


def compact(
    table: DatePartitionedTable, target_bytes: int = TARGET_BYTES
) -> list[date | None]:
    """Compact partitions with more files than needed at `target_bytes` each; return their dates.

    Other partitions are left untouched. The table must have no concurrent writers.
    """
    _recover_interrupted_compaction(table)
    target_file_counts = {
        day: target_count
        for day, file_count, n_bytes in get_partition_sizes(table).collect()
        if file_count > (target_count := max(math.ceil(n_bytes / target_bytes), 1))
    }
    if target_file_counts:
        backup_dir = UniqueFolder(table.spark, f"{table.path}/{_COPIES}", "days")
        backup = DatePartitionedTable(
            table.spark, backup_dir.path, table.schema, table.day_column
        )
        source_df = table.read_all_columns(target_file_counts)
        backup.append(
            repartition_by_day(source_df, table.day_column, target_file_counts)
        )
        backup_dir.create_text(f"{backup_dir.path}/{_COMPLETE}", "")
        table.replace_placed_days(
            repartition_by_day(
                backup.read_all_columns(), table.day_column, target_file_counts
            )
        )
        backup_dir.create_text(f"{backup_dir.path}/{_SETTLED}", "")
        backup_dir.discard()
    return list(target_file_counts)


def _recover_interrupted_compaction(table: DatePartitionedTable) -> None:
    fs = FileSystem(table.spark, table.path)
    for name in fs.names(f"{table.path}/{_COPIES}"):
        backup_path = f"{table.path}/{_COPIES}/{name}"
        if fs.exists(f"{backup_path}/{_COMPLETE}") and not fs.exists(
            f"{backup_path}/{_SETTLED}"
        ):
            backup = DatePartitionedTable(
                table.spark, backup_path, table.schema, table.day_column
            )
            backup_df = backup.read_all_columns()
            existing_df = backup_df.limit(0).unionByName(
                table.read_all_columns(backup.days()), True
            )
            table.append(backup_df.exceptAll(existing_df.select(*backup_df.columns)))
            fs.create_text(f"{backup_path}/{_SETTLED}", "")
