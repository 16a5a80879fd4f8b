"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import daybook
from daybook.llm.arrays import lengths_to_offsets
from daybook.scratch import create_scratch_folder

# Intermediate arrays take about 20x the size of the text. A text over this limit is not split.
MAX_BATCH_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with this library available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches with about `MAX_BATCH_BYTES` in the `text` column."""

    def apply(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield from func(batch)

    return map_batches(df, apply, schema)


def rebatch_by_text_size(batches: Batches) -> Batches:
    """Split batches into slices with about `MAX_BATCH_BYTES` in the `text` column."""
    return (
        batch[start:stop]
        for batch in batches
        for start, stop in _slice_bounds(batch["text"])
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func`, which returns one value per text, in an Arrow UDF of SQL type `return_type`."""
    _prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [func(texts[start:stop]) for start, stop in _slice_bounds(texts)]
            )
        )

    return F.arrow_udf(apply, return_type)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship the library to executors.

    Batches are kept small because several copies of each are held in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    root = Path(daybook.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the library was imported from an archive, `--py-files` has already distributed it.
        if app_id in _shipped_app_ids or not root.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in root.rglob("*.py"):
                archive.write(module, module.relative_to(root.parent))
        folder = create_scratch_folder(spark)
        path = f"{folder.path}/daybook-workers.zip"
        folder.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    batch_starts = np.flatnonzero(np.diff(byte_offsets // MAX_BATCH_BYTES, prepend=-1))
    return pairwise([*batch_starts.tolist(), len(texts)])
