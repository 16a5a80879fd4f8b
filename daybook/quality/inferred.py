"""Type inference and profiling for CSV files without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.values import null_if_missing, parse_amount
from daybook.operators.joins import join_with_known_size
from daybook.scratch import materialize

# Ordered from narrowest to widest. A column takes the widest type among its values.
_TYPES = ("empty", "integer", "number", "text")
_EMPTY, _INTEGER, _NUMBER, _TEXT = range(len(_TYPES))


def infer_type_rank(value: Column) -> Column:
    return (
        F.when(value.isNull(), _EMPTY)
        .when(value.rlike(r"\A[+-]?[0-9]{1,18}\z"), _INTEGER)
        .when(parse_amount(value).isNotNull(), _NUMBER)
        .otherwise(_TEXT)
    )


def type_name(width: Column) -> Column:
    return F.lit(list(_TYPES))[width]


def profile_files(records: DataFrame) -> DataFrame:
    """Return each column's inferred type and null count, with its file's row and duplicate counts.

    `records` holds `file`, the header `names` and each record's `fields` (null for the header row).
    Overlong records are excluded. Rows are compared using the inferred types, so `1.5` equals
    `1.50` in a numeric column. Large files are distributed across tasks like any other table.
    """
    fields = F.col("fields")
    values = F.transform(
        "names", lambda _, index: null_if_missing(F.get(fields, index))
    )
    well_formed = records.filter(fields.isNull() | (F.size(fields) <= F.size("names")))
    rows = well_formed.withColumns(
        {"values": values, "is_row": fields.isNotNull()}
    ).drop("fields")

    value = F.get("values", F.col("place"))
    column_stats = materialize(
        rows.select("*", F.posexplode("names").alias("place", "column_name"))
        .groupBy("file", "place", "column_name")
        .agg(
            F.max(infer_type_rank(value)).alias("width"),
            F.count_if("is_row").alias("n_rows"),
            F.count_if(F.col("is_row") & value.isNull()).alias("n_null"),
        )
    )
    ordered_columns = F.sort_array(F.collect_list(F.struct("place", "width")))
    type_ranks = column_stats.rows.groupBy("file").agg(
        ordered_columns["width"].alias("widths")
    )
    distinct_counts = (
        join_with_known_size(
            rows.filter("is_row"), type_ranks, ["file"], "inner", column_stats.n_bytes
        )
        .select("file", F.zip_with("values", "widths", _normalize_value))
        .distinct()
        .groupBy("file")
        .count()
    )
    return column_stats.rows.join(distinct_counts, "file", "left").select(
        "file",
        "column_name",
        type_name(F.col("width")).alias("inferred_type"),
        "n_rows",
        "n_null",
        (F.col("n_rows") - F.zeroifnull("count")).alias("n_duplicate_rows"),
    )


def _normalize_value(value: Column, width: Column) -> Column:
    return (
        F.when(width == _INTEGER, value.try_cast("bigint").cast("string"))
        .when(width == _NUMBER, parse_amount(value).cast("string"))
        .otherwise(value)
    )
