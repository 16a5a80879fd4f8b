"""Read CSV files uploaded by affiliated shops from a table with one row per file.

The table has the columns file_id, dataset, ingest_date, file_name and file_text. Each file is
parsed within its row using its own header, so reading requires no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import COLUMNS_SENT, INGEST_DATE, Dataset
from daybook.functions.csv_text import extract_header, split_fields, split_records
from daybook.functions.names import standard_names
from daybook.sources.deliveries import OVERLONG, RESERVED_NAMES, build_malformed_record


def file_label() -> Column:
    """Return `file_id:file_name` for logs and quarantine tables, since file names aren't unique."""
    return F.concat_ws(":", "file_id", "file_name")


def with_header(files: DataFrame, reserved_names: tuple[str, ...] = ()) -> DataFrame:
    """Add the header's `raw_names` and standardized `names`; both are null without a header."""
    return (
        files.withColumn("__header", extract_header(F.col("file_text")))
        .withColumn("raw_names", split_fields(F.col("__header")))
        .withColumn("names", standard_names(F.col("raw_names"), reserved_names))
        .drop("__header")
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per `record`, with `fields` and `record_no` (0 for the header)."""
    metadata_cols = [name for name in files.columns if name != "file_text"]
    records = F.posexplode(split_records(F.col("file_text"))).alias(
        "record_no", "record"
    )
    return files.select(*metadata_cols, records).withColumns(
        {
            "record_no": F.col("record_no").cast("bigint"),
            "fields": split_fields(F.col("record")),
        }
    )


def read_uploads(
    files: DataFrame, dataset: Dataset, per_file: bool = False
) -> DataFrame:
    """Parse a dataset's uploaded files into string columns, in the same format as a CSV delivery.

    The output includes every column found in any header. With `per_file`, each file is treated as
    a separate delivery, and rows include their `file_id` and that file's column names.
    """
    reserved_names = (*RESERVED_NAMES, "file_id") if per_file else RESERVED_NAMES
    dataset_files = with_header(
        files.filter(F.col("dataset") == dataset.name), reserved_names
    )
    name_rows = (
        dataset_files.select(F.explode_outer("names")).dropna().distinct().collect()
    )
    columns = [
        *dataset.columns,
        *sorted({name for (name,) in name_rows}.difference(dataset.columns)),
    ]

    names, fields = F.col("names"), F.col("fields")
    indices = F.transform(
        F.lit(columns), lambda name: F.array_position(names, name).cast("int") - 1
    )
    values = [
        F.expr(f"get(fields, places[{i}])").alias(name)
        for i, name in enumerate(columns)
    ]
    source_cols = ["file_id", names.alias(COLUMNS_SENT)] if per_file else []
    reason = F.when(F.size(fields) > F.size(names), OVERLONG)
    malformed = build_malformed_record(
        reason, file_label(), F.col("record_no"), F.col("record")
    )
    return (
        explode_records(dataset_files.withColumn("places", indices))
        .filter(F.col("record_no") > 0)
        .select(*values, INGEST_DATE, *source_cols, malformed)
    )
