"""Archive of raw exchange-rate documents, stored as `<path>/YYYY-MM-DD/rates.json`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.filesystem import FileSystem, TemporaryFolder, escape_glob
from daybook.frames import create_local_df
from daybook.scratch import materialize
from daybook.sources.responses import HTTP_OK, json_string, json_integer

_FILE_NAME = "rates.json"
_DOCUMENT_SCHEMA = (
    "base_code variant, time_last_update_unix variant, time_next_update_unix variant,"
    " conversion_rates map<string, string>"
)
# Valid timestamp range (years 1 to 9999) in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


class RateArchive:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    def write(self, snapshots_df: DataFrame) -> None:
        """Archive the raw `body` for each `snapshot_date`.

        Spark doesn't support custom output file names, so each call writes to its own staging
        directory and then renames the files to their final paths.
        """
        n_partitions = self._spark.sparkContext.defaultParallelism
        documents_df = snapshots_df.selectExpr(
            "snapshot_date AS day", "body"
        ).repartition(n_partitions)
        with TemporaryFolder(self._spark, self.path, "_staging") as staging:
            documents_df.write.mode("append").partitionBy("day").text(staging.path)
            archived_days = set(staging.names(self.path))
            for name in staging.names(staging.path):
                day, staged_dir = name.removeprefix("day="), f"{staging.path}/{name}"
                (part_file,) = staging.names(staged_dir)
                if day in archived_days:
                    staging.replace(
                        f"{staged_dir}/{part_file}", f"{self.path}/{day}/{_FILE_NAME}"
                    )
                else:
                    staging.rename(
                        f"{staged_dir}/{part_file}", f"{staged_dir}/{_FILE_NAME}"
                    )
                    staging.rename(staged_dir, f"{self.path}/{day}")

    def summary(self) -> DataFrame:
        """Return each document's date, base currency, update times and distinct currency count."""
        parsed_df = self._texts().withColumn(
            "document", F.from_json("body", _DOCUMENT_SCHEMA)
        )
        currency_codes = F.array_distinct(F.map_keys("conversion_rates"))
        return parsed_df.select("fetch_date", "document.*").select(
            "fetch_date",
            json_string(F.col("base_code")).alias("base_code"),
            _epoch_to_timestamp(F.col("time_last_update_unix")).alias("last_update"),
            _epoch_to_timestamp(F.col("time_next_update_unix")).alias("next_update"),
            F.size(currency_codes).cast("bigint").alias("n_codes"),
        )

    def responses(self) -> DataFrame:
        """Return the documents as rate responses; each date's last file by name takes precedence.

        The result is materialized so that rate lookups avoid small files and survive a rewrite.
        """
        window = Window.partitionBy("fetch_date").orderBy("file_name")
        responses_df = self._texts().select(
            F.row_number().over(window).cast("bigint").alias("response_id"),
            "fetch_date",
            F.lit(HTTP_OK).alias("http_status"),
            "body",
        )
        return materialize(responses_df).rows

    def _texts(self) -> DataFrame:
        if not FileSystem(self._spark, self.path).exists(self.path):
            return create_local_df(
                self._spark, [], "fetch_date date, file_name string, body string"
            )
        reader = self._spark.read.options(
            pathGlobFilter="*.json", recursiveFileLookup=True
        )
        raw_df = reader.text(escape_glob(self.path), wholetext=True)
        date_string = F.regexp_extract(
            "_metadata.file_path", r"/(\d{4}-\d\d-\d\d)/[^/]*\z", 1
        )
        fetch_date = date_string.try_cast("date").alias("fetch_date")
        return raw_df.select(
            fetch_date, "_metadata.file_name", F.col("value").alias("body")
        ).dropna()


def _epoch_to_timestamp(epoch_seconds: Column) -> Column:
    seconds = json_integer(epoch_seconds)
    return F.timestamp_seconds(
        F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )
