"""Checks on uploaded CSV files: headers, ragged records, types, duplicates and missing inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE
from daybook.functions.csv_text import split_records
from daybook.functions.values import null_if_missing
from daybook.operators.joins import lookup_join
from daybook.quality.deliveries import expected_deliveries
from daybook.quality.inferred import profile_files, type_name, infer_type_rank
from daybook.scratch import materialize
from daybook.sources.uploads import explode_records, with_header


def extract_header_fields(files: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its raw and standardized names."""
    fields = F.posexplode_outer(F.arrays_zip("raw_names", "names")).alias(
        "index", "field"
    )
    return (
        with_header(files)
        .select("file_id", fields)
        .filter(F.isnotnull("index"))
        .select(
            "file_id",
            (F.col("index") + 1).alias("column_no"),
            F.col("field.raw_names").alias("raw_name"),
            F.col("field.names").alias("standard_name"),
        )
    )


def find_ragged_records(files: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, with their load outcome."""
    n_fields = F.size("fields")
    n_expected = F.col("n_expected")
    with_expected_count = with_header(files).select(
        *files.columns, F.size("raw_names").alias("n_expected")
    )
    return (
        explode_records(with_expected_count)
        .filter(n_fields != n_expected)
        .withColumns(
            {
                "n_fields": n_fields,
                "outcome": F.when(n_fields > n_expected, "quarantined").otherwise(
                    "padded"
                ),
            }
        )
    )


def profile_schema(files: DataFrame) -> DataFrame:
    """Return file, row and non-null counts and the inferred type per dataset, date and column."""
    is_header = F.col("record_no") == 0
    value = F.col("value")
    return (
        explode_records(
            with_header(files).select("dataset", INGEST_DATE, "names", "file_text")
        )
        .filter(F.size("fields") <= F.size("names"))
        .select("*", F.posexplode_outer("names").alias("index", "column_name"))
        .withColumn(
            "value",
            F.when(~is_header, null_if_missing(F.get("fields", F.col("index")))),
        )
        .groupBy("dataset", INGEST_DATE, "column_name")
        .agg(
            F.count_if(is_header).alias("n_files"),
            F.count_if(~is_header).alias("n_rows"),
            F.count(value).alias("n_non_null"),
            type_name(F.max(infer_type_rank(value))).alias("inferred_type"),
        )
    )


def profile_uploads(files: DataFrame) -> DataFrame:
    """Run `profile_files` on uploads, identifying each file by its `file_id`."""
    records = explode_records(
        with_header(files).select("file_id", "names", "file_text")
    )
    fields = F.when(F.col("record_no") > 0, F.col("fields")).alias("fields")
    profile = profile_files(
        records.select(F.col("file_id").alias("file"), "names", fields)
    )
    return profile.withColumnRenamed("file", "file_id")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier one in their dataset, with the first's ID."""
    hashed = materialize(
        files.filter(F.col("file_text") != "")
        .withColumn("digest", F.sha2("file_text", 256))
        .drop("file_text")
    )
    duplicate_groups = (
        hashed.rows.groupBy("dataset", "digest")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("n_uploads"))
        .filter(F.col("n_uploads") > 1)
    )
    return (
        lookup_join(
            hashed.rows,
            duplicate_groups,
            ["dataset", "digest"],
            "inner",
            hashed.n_bytes,
        )
        .filter(F.col("file_id") != F.col("first_file_id"))
        .select(
            "file_id", "dataset", INGEST_DATE, "file_name", "first_file_id", "n_uploads"
        )
    )


def get_input_states(files: DataFrame) -> DataFrame:
    """Classify the input for each dataset and date as present, empty or missing."""
    n_records = F.greatest(F.size(split_records(F.col("file_text"))) - 1, F.lit(0))
    counts = files.groupBy("dataset", INGEST_DATE).agg(
        F.count("*").alias("n_files"), F.sum(n_records).alias("n_records")
    )
    state = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_records") == 0, "empty")
        .otherwise("present")
    )
    return (
        expected_deliveries(files)
        .join(counts, ["dataset", INGEST_DATE], "left")
        .fillna(0)
        .withColumn("input_state", state)
    )
