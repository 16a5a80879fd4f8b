"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join

_SKETCH_ACCURACY = 10_000
# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY; the bounds allow 3x that.
_RANK_ERROR_MARGIN = 3 / _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return a column per probability p, holding the value at rank ceil(p * n) in each n-row group.

    A quantile sketch gives lower and upper bounds. A second pass counts the values below the lower
    bound, so only the few distinct values in range are sorted. Keys and values must not be null.
    """
    bound_probabilities = [
        min(max(probability + margin, 0.0), 1.0)
        for probability in probabilities.values()
        for margin in (-_RANK_ERROR_MARGIN, _RANK_ERROR_MARGIN)
    ]
    sketch_df = df.groupBy(*keys).agg(
        F.count("*").alias("__size"),
        F.percentile_approx(value_col, bound_probabilities, _SKETCH_ACCURACY).alias(
            "__borders"
        ),
    )
    quantile_bounds = [
        F.struct(
            F.lit(name).alias("__quantile"),
            F.greatest(F.ceil(F.col("__size") * probability), F.lit(1)).alias(
                "__place"
            ),
            F.col("__borders")[2 * index].alias("__low"),
            F.col("__borders")[2 * index + 1].alias("__high"),
        )
        for index, (name, probability) in enumerate(probabilities.items())
    ]
    value_counts_df = (
        lookup_join(df, sketch_df, keys, "inner")
        .select(*keys, value_col, F.inline(F.array(*quantile_bounds)))
        .filter(F.col(value_col) <= F.col("__high"))
        .groupBy(
            *keys,
            "__quantile",
            "__place",
            F.greatest(value_col, "__low").alias(value_col),
        )
        .count()
    )
    running_window = Window.partitionBy(*keys, "__quantile").orderBy(value_col)
    return (
        value_counts_df.withColumn("__reached", F.sum("count").over(running_window))
        .filter(F.col("__reached") >= F.col("__place"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("__quantile") == name, F.col(value_col))).alias(name)
                for name in probabilities
            )
        )
    )
