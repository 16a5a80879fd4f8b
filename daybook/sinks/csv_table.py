"""Date-partitioned CSV tables for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.functions.csv_text import split_fields
from daybook.functions.times import format_utc
from daybook.sinks.day_table import DatePartitionedTable, build_partition_writer
from daybook.sources.layouts import CsvLayout, group_files_by_layout, read_records

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_FILE = 200_000


class CsvDatePartitionedTable(DatePartitionedTable):
    """A CSV table with headers, minimal quoting, nulls as empty fields and UTC timestamps."""

    def records(self) -> DataFrame:
        """Return the partition date and raw text (`csv_record`) of every record."""
        empty_df = self._no_rows().select(self.day_column, F.lit("").alias("record"))
        records_df = union_all(
            [empty_df, *self._records(list(self._folders().values())).values()]
        )
        return records_df.select(self.day_column, F.col("record").alias("csv_record"))

    def _save(self, rows: DataFrame, mode: str) -> None:
        timestamp_columns = {
            name: format_utc(rows[name])
            for name, dtype in rows.dtypes
            if dtype == "timestamp"
        }
        writer = build_partition_writer(
            rows.withColumns(timestamp_columns), self.day_column, mode
        )
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
            self.path
        )

    def _load(self, partition_paths: list[str], all_columns: bool) -> DataFrame:
        dfs = [self._no_rows()]
        dtypes = dict(dfs[0].dtypes)
        for layout, records_df in self._records(partition_paths).items():
            typed_columns = (
                F.nullif(F.get("fields", index), F.lit("")).try_cast(
                    dtypes.get(name, "string")
                )
                for index, name in enumerate(layout.names)
            )
            split_df = records_df.withColumn("fields", split_fields(F.col("record")))
            typed_df = split_df.select(*typed_columns, self.day_column)
            dfs.append(typed_df.toDF(*layout.names, self.day_column))
        return union_all(dfs) if all_columns else union_all(dfs).select(*dtypes)

    def _records(self, partition_paths: list[str]) -> dict[CsvLayout, DataFrame]:
        reader = self.spark.read.option("basePath", self.path)
        reader = reader.schema(f"value string, {self.day_column} date")
        files_by_layout = group_files_by_layout(self.spark, partition_paths)
        return {
            layout: read_records(reader, layout, files)
            for layout, files in files_by_layout.items()
        }
