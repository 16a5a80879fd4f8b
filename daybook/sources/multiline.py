"""Parallel parsing of CSV files with line breaks inside quoted fields.

Spark reads such a file in a single task, because a line alone doesn't show whether it starts inside
quotes. This module evaluates each file block for both initial quote states, then resolves the
actual state from a summary with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.csv_text import (
    has_valid_closing_quote,
    ends_in_quotes,
    strip_carriage_return,
)
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import merge_continuation_lines
from daybook.scratch import materialize


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Return each record's partition columns, `file_path`, `record` and `line_no` (0 for headers).

    `lines` must be a text scan split on line feeds only. A quoted field spans lines only if its
    closing quote ends a field. Other quotes are treated as stray and never consume later records.
    """
    keys = [*lines.drop("value").columns, "file_path"]
    numbered_df = _with_line_positions(lines).select(
        *keys, "line_no", "line_text", "continues", "is_continued"
    )
    is_multiline = F.col("continues") | F.col("is_continued")
    merged_df = merge_continuation_lines(
        numbered_df.filter(is_multiline), keys, ~F.col("continues")
    )
    return (
        merged_df.union(numbered_df.filter(~is_multiline).select(*merged_df.columns))
        .withColumn("record", strip_carriage_return(F.col("line_text")))
        .filter(F.col("record") != "")
        .select(*keys, "record", "line_no")
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add `line_no` (0 for the header) and the `continues` and `is_continued` flags."""
    text = F.col("line_text")
    block_window = Window.partitionBy("file_path", "block").orderBy("place")
    transitions = lines.withColumnRenamed("value", "line_text").select(
        "*",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        ends_in_quotes(text).alias("from_outside"),
        ends_in_quotes(text, starts_in_quotes=True).alias("from_inside"),
        has_valid_closing_quote(text).alias("clean"),
    )
    reverse_block_window = Window.partitionBy("file_path", "block").orderBy(
        F.desc("place")
    )
    transitions = transitions.withColumns(
        {
            "from_inside": F.expr("if(NOT clean, from_outside, from_inside)"),
            "next_clean": F.last("clean", ignorenulls=True).over(reverse_block_window),
        }
    ).withColumn("no", F.row_number().over(block_window))
    line_states = materialize(_accumulate_quote_state(transitions, block_window)).rows

    file_window = Window.partitionBy("file_path")
    ordered_file_window = file_window.orderBy("block")
    block_summaries = line_states.groupBy("file_path", "block").agg(
        *(F.max_by(name, "no").alias(name) for name in ("from_outside", "from_inside")),
        F.max("no").alias("n_lines"),
        F.min(F.when(~text.isin("", "\r"), F.col("no"))).alias("first_filled"),
        F.min_by("next_clean", "no").alias("first_clean"),
    )
    lookahead_window = file_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.col("offset")
    block_states = (
        _accumulate_quote_state(block_summaries, ordered_file_window)
        .withColumn(
            "offset", F.sum("n_lines").over(ordered_file_window) - F.col("n_lines")
        )
        .select(
            "file_path",
            "block",
            offset,
            F.col("before_from_outside").alias("starts_inside"),
            F.min(offset + F.col("first_filled")).over(file_window).alias("header_no"),
            F.last("first_clean", ignorenulls=True)
            .over(lookahead_window)
            .alias("later_clean"),
        )
    )
    return lookup_join(line_states, block_states, ["file_path", "block"]).selectExpr(
        "*",
        "offset + no - header_no AS line_no",
        "if(starts_inside, before_from_inside, before_from_outside)"
        " AND coalesce(next_clean, later_clean, false) AS continues",
        "if(starts_inside, from_inside, from_outside) AS is_continued",
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote-state transitions cumulatively over `window`.

    On input, `from_outside` and `from_inside` indicate whether a row ends inside quotes for each
    initial state. On output, they cover the window start through the current row, and the two
    `before_...` columns hold the previous row's values. A transition preserves, toggles or resets
    the state to a constant, so only the last reset and the toggles after it matter.
    """
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(cumulative)
    initial = {"from_outside": False, "from_inside": True}
    return (
        transitions.withColumn(
            "flipped", F.count_if(outside & ~inside).over(cumulative) % 2 == 1
        )
        .withColumns(
            {n: F.coalesce(last_reset, F.lit(s)) != flipped for n, s in initial.items()}
        )
        .withColumns(
            {f"before_{n}": F.lag(n, 1, s).over(window) for n, s in initial.items()}
        )
        .drop("flipped")
    )
