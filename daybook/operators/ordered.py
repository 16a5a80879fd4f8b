"""Order-dependent operators that never sort a whole group in one task.

Each group is range-partitioned into slices, such as time buckets. Window functions run within each
slice, and state is carried across boundaries in a table with one or two rows per slice. Large
slices are detected by sampling and split further into parts, using the sampled rows as boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import get_shuffle_partitions, union_all
from daybook.operators.joins import join_with_known_size, lookup_join
from daybook.scratch import materialize

PART = "__part"

_SLICE = "__slice"
_LINES_PER_SLICE = 100_000
# A slice counts as large if it holds at least half of one task's share of the sample.
_SAMPLES_PER_TASK = 32


class CarryAggregate(NamedTuple):
    """A sum, min or max of `value` over a group's preceding parts, or following ones if `later`."""

    combine: Callable[[Column | str], Column]
    value: Column
    later: bool = False


def in_parts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **carry_aggs: CarryAggregate,
) -> DataFrame:
    """Materialize `df` and add `PART` to keep windows partitioned by `keys` and `PART` small.

    Large groups are detected by sampling and split at the sampled rows into parts numbered by
    `order`; ties may be split arbitrarily. `PART` is null for all other groups. Each entry in
    `carry_aggs` also adds a column, which is null where there are no parts to aggregate over.
    """
    materialized = materialize(df)
    sample_size = _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # Break ties by row index in the materialized file, which is stable across task retries.
    sort_key = F.struct(*order, "_metadata.row_index")
    keyed_df = materialized.rows.select(
        "*", F.struct(*keys).alias("__group"), sort_key.alias("__place")
    )
    large_groups = materialize(
        keyed_df.sample(sample_size / max(materialized.n_rows, sample_size), seed=1)
        .groupBy("__group")
        .agg(F.sort_array(F.collect_list("__place")).alias("__cuts"))
        .filter(F.size("__cuts") >= _SAMPLES_PER_TASK / 2)
    )
    if not large_groups.n_rows:
        null_cols = {
            name: F.when(F.lit(False), agg.value) for name, agg in carry_aggs.items()
        }
        return materialized.rows.withColumns(
            {PART: F.lit(None).cast("int"), **null_cols}
        )

    part_id = F.when(
        F.isnotnull("__cuts"), _bisect_boundaries(F.col("__place"), sample_size)
    )
    joined_df = join_with_known_size(
        keyed_df, large_groups.rows, ["__group"], "left", large_groups.n_bytes
    )
    split_df = joined_df.select(*df.columns, "__group", part_id.alias(PART))
    if carry_aggs:
        split_df = lookup_join(
            split_df, _compute_carry_aggregates(split_df, carry_aggs), ["__group", PART]
        )
    return split_df.select(*df.columns, PART, *carry_aggs)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value_col` as `output_col`, or null on a group's first row.

    `slice_expr` must be non-decreasing along `order`, and `value_col` must not contain nulls.
    """
    slice_window = Window.partitionBy(*keys, _SLICE, PART).orderBy(*order)
    lagged_df = in_parts(
        df.withColumn(_SLICE, slice_expr), [*keys, _SLICE], order
    ).withColumns(
        {
            output_col: F.lag(value_col).over(slice_window),
            "__next": F.lead(value_col).over(slice_window),
        }
    )
    is_slice_start = F.isnull(output_col)
    boundary_window = Window.partitionBy(*keys).orderBy(_SLICE, PART, ~is_slice_start)
    slice_starts_df = (
        lagged_df.filter(is_slice_start | F.isnull("__next"))
        .withColumn("__before", F.lag(value_col).over(boundary_window))
        .filter(is_slice_start)
        .select(*df.columns, F.col("__before").alias(output_col))
    )
    return (
        lagged_df.filter(~is_slice_start)
        .select(*df.columns, output_col)
        .unionByName(slice_starts_df)
    )


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    probe_position_col: str,
    event_position_col: str,
    slice_fn: Callable[[Column], Column],
) -> DataFrame:
    """Join each probe row to the latest event in its group at or before the probe's position.

    Event columns are null if nothing matches; null keys and positions never match. Event positions
    must be unique within a group, and `slice_fn` must be non-decreasing in the position.
    """
    payload_cols = [
        name for name in events_df.columns if name not in (*keys, event_position_col)
    ]
    sliced_events_df = events_df.dropna(subset=[*keys, event_position_col]).select(
        *keys,
        slice_fn(F.col(event_position_col)).alias(_SLICE),
        F.col(event_position_col).alias("__position"),
        F.struct(event_position_col, *payload_cols).alias("__event"),
    )
    position = F.col(probe_position_col)
    # Distribute probes with a null position by hash so they don't all land in one slice.
    sliced_probes_df = probes_df.withColumns(
        {
            _SLICE: F.coalesce(slice_fn(position), F.xxhash64(*probes_df.columns)),
            "__position": position,
            "__is_probe": F.lit(True),
        }
    )
    timeline_df = in_parts(
        union_all([sliced_probes_df, sliced_events_df]),
        [*keys, _SLICE],
        ["__position", "__is_probe"],
    )

    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE, PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_events_df = (
        timeline_df.filter(F.isnotnull("__position"))
        .groupBy(*keys, _SLICE, PART)
        .agg(F.max("__event").alias("__last"), F.max("__is_probe").alias("__probed"))
        .withColumn("__event", F.max("__last").over(preceding_slices_window))
        .filter(F.col("__probed") & F.isnotnull("__event"))
        .select(*keys, _SLICE, PART, "__event")
    )

    # Nulls sort first, so the carried event starts its slice and events precede probes on ties.
    running_window = (
        Window.partitionBy(*keys, _SLICE, PART)
        .orderBy("__position", "__is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_event = F.last("__event", ignorenulls=True).over(running_window)
    return (
        union_all([timeline_df, carried_events_df])
        .withColumn("__event", F.when(position.isNotNull(), last_event))
        .filter("__is_probe")
        .select(*probes_df.columns, "__event.*")
    )


def merge_continuation_lines(
    lines_df: DataFrame, keys: Sequence[str], is_entry_start: Column
) -> DataFrame:
    """Concatenate lines (line_no, line_text) into entries that begin where `is_entry_start` holds.

    Each entry keeps its first line number. Lines before a group's first entry are dropped.
    """
    entry_starts_df = lines_df.filter(is_entry_start).select(
        *keys, F.col("line_no").alias("__first")
    )
    entry_lines_df = as_of_join(
        lines_df,
        entry_starts_df,
        keys,
        "line_no",
        "__first",
        lambda line_no: F.floor(line_no / _LINES_PER_SLICE),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return (
        entry_lines_df.filter(F.isnotnull("__first"))
        .groupBy(*keys, "__first")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumnRenamed("__first", "line_no")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`. Keys must not be null.

    The slices are sorted range partitions. They are materialized because recomputing them could
    sample different partition boundaries.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), "__place": F.monotonically_increasing_id()}
        )
    ).rows
    running_window = Window.partitionBy(*keys).orderBy(_SLICE)
    n_preceding_rows = F.sum("__size").over(running_window) - F.col("__size")
    offsets_df = (
        indexed_df.groupBy(*keys, _SLICE)
        .agg(F.count("*").alias("__size"), F.min("__place").alias("__first"))
        .select(
            *keys, _SLICE, (n_preceding_rows - F.col("__first") + 1).alias("__shift")
        )
    )
    return indexed_df.join(offsets_df, [*keys, _SLICE]).select(
        *df.columns, (F.col("__place") + F.col("__shift")).alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows in `order`, which must have no ties.

    Each range partition is summed in its own task. Only the partition totals go to a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn(_SLICE, F.spark_partition_id())
    ).rows
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy(_SLICE)
        .agg(F.sum(value).alias("__total"))
        .select(
            _SLICE,
            F.sum("__total").over(preceding_window.orderBy(_SLICE)).alias("__start"),
        )
    )
    local_sum = F.sum(value).over(preceding_window.partitionBy(_SLICE).orderBy(*order))
    prefix_sum = F.zeroifnull("__start") + F.zeroifnull(local_sum)
    return partitioned_df.join(F.broadcast(offsets_df), _SLICE).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _bisect_boundaries(sort_key: Column, max_boundaries: int) -> Column:
    """Count the sorted `__cuts` (up to `max_boundaries`) <= `sort_key` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get("__cuts", index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**n for n in range(max_boundaries.bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )


def _compute_carry_aggregates(
    split_df: DataFrame, carry_aggs: Mapping[str, CarryAggregate]
) -> DataFrame:
    """Compute the carry aggregates for each part of the groups that were split."""
    group_window = Window.partitionBy("__group")
    windows = {
        later: group_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for later, order in ((False, F.asc(PART)), (True, F.desc(PART)))
    }
    part_aggs = (agg.combine(agg.value).alias(name) for name, agg in carry_aggs.items())
    carry_cols = {
        name: agg.combine(name).over(windows[agg.later])
        for name, agg in carry_aggs.items()
    }
    return (
        split_df.filter(F.isnotnull(PART))
        .groupBy("__group", PART)
        .agg(*part_aggs)
        .withColumns(carry_cols)
    )
