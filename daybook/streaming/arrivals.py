"""File stream source and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.datasets import Dataset
from daybook.filesystem import escape_glob
from daybook.sinks.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `path` using the dataset's raw schema."""
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(dataset.raw_schema).parquet(escape_glob(path))


class StreamingJob(ABC):
    """Base class for jobs with checkpoints and state in the warehouse under `streams/<name>`."""

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str, *inputs: Dataset):
        self.warehouse = warehouse
        self.folder = f"streams/{name}"
        self.inputs = inputs

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with one stream per dataset in `inputs`, resuming from any checkpoint.

        `every` sets a processing-time trigger interval, such as "5 minutes". If omitted, the query
        processes all available files and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.handle)
            .outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.path(f"{self.folder}/progress")
            )
            .trigger(**trigger)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `handle`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored result. The last batch may be replayed on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""
