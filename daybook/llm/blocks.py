"""Integer tables that are sharded by key and shuffled as compressed blocks.

Stored as a Spark row, an n-gram takes several times the size of its text. To avoid that overhead,
each task sends all its entries for a shard as a single (shard, block) row. A table is a matrix with
one column per entry. Its first row holds the keys unless they are passed separately.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import get_shuffle_partitions
from daybook.llm.arrays import splitmix64
from daybook.llm.workers import Batches, map_batches

SCHEMA = "shard int, block binary"

# Number of entries that fit in the CPU cache along with their working arrays.
ENTRIES_IN_CACHE = 2**15

TableTransform = Callable[[np.ndarray], np.ndarray]

# A task holds the distinct keys of one shard in memory.
_KEYS_PER_SHARD = 3_000_000
_MIN_SHARDS = 64
_ENTRIES_PER_BATCH = 2**20
# Block header: the table's shape, then for each row a run-length encoding flag, the offset
# subtracted from its values, and their width in bytes.
_SHAPE = struct.Struct("<BI")
_ROW = struct.Struct("<?qB")


def get_shard_count(n_keys: int) -> int:
    return max(_MIN_SHARDS, n_keys // _KEYS_PER_SHARD)


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard id in [0, `n_shards`) using its upper 32 bits."""
    return (hashes >> 32) * n_shards >> 32


def pack(table: np.ndarray | Sequence[np.ndarray]) -> bytes:
    """Serialize and compress a table, using minimal byte widths and run-length encoding per row.

    Only rows that mostly consist of runs are run-length encoded. Bytes of equal significance are
    stored contiguously (byte shuffling) so that small values compress well.
    """
    parts = [_SHAPE.pack(len(table), len(table[0]))]
    for values in table:
        changes = values[1:] != values[:-1]
        use_rle = np.count_nonzero(changes) < len(changes) // 2
        if use_rle:
            parts.append(np.packbits(changes))
            values = np.append(values[0], values[1:].compress(changes))
        offset = int(values.min(initial=0))
        width = ((int(values.max(initial=0)) - offset).bit_length() + 7) // 8
        value_bytes = (values - offset).astype("<i8", copy=False).view(np.uint8)
        parts += (value_bytes[byte_idx::8].copy() for byte_idx in range(width))
        parts[0] += _ROW.pack(use_rle, offset, width)
    stream = zstandard.ZstdCompressor(1).compressobj(sum(map(len, parts)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    return (
        b"".join(stream.compress(part) + stream.flush(flush_mode) for part in parts)
        + stream.flush()
    )


def unpack(block: bytes) -> np.ndarray:
    stream = zstandard.ZstdDecompressor().stream_reader(block)

    def read(n_bytes: int) -> np.ndarray:
        return np.frombuffer(stream.read(n_bytes), np.uint8)

    table = np.empty(_SHAPE.unpack(read(_SHAPE.size)), np.int64)
    for row, (use_rle, offset, width) in zip(
        table, _ROW.iter_unpack(read(_ROW.size * len(table)))
    ):
        n_values, last_idx = len(row), len(row) - 1
        if use_rle:
            changes = np.unpackbits(read((last_idx + 7) // 8)).view(bool)
            run_lengths = np.diff(
                np.flatnonzero(changes), prepend=[-1], append=[last_idx]
            )
            n_values = len(run_lengths)
        values = np.zeros(n_values, "<i8")
        for byte_idx in range(width):
            values.view(np.uint8)[byte_idx::8] = read(n_values)
        np.add(values.repeat(run_lengths) if use_rle else values, offset, out=row)
    return table


def deal(
    table: np.ndarray,
    n_shards: int,
    keys: np.ndarray | None = None,
    write: Callable[[np.ndarray], bytes] = pack,
) -> pa.RecordBatch:
    """Hash-partition the entries by key and return one block per non-empty shard."""
    keys = table[0] if keys is None else keys
    shards = hash_to_shard(splitmix64(keys), n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[order])
    shard_tables = (
        table.take(indices, axis=1) for indices in np.split(order, starts)[1:]
    )
    packed = map(write, [table] if len(starts) == 1 else shard_tables)
    return _to_block_batch(shards[order[starts]].tolist(), packed)


def summed(
    table: np.ndarray, keys: np.ndarray | None = None, n_labels: int = 1
) -> np.ndarray:
    """Group entries by key, in ascending order, and sum all rows except the first `n_labels`."""
    unique_idx, duplicate_idx, group_ids = _group_keys(
        table[0] if keys is None else keys
    )
    sums = table.take(unique_idx, axis=1)
    for row in range(n_labels, len(table)):
        np.add.at(sums[row], group_ids, table[row].take(duplicate_idx))
    return sums


def coalesce_tables(
    tables: Iterable[np.ndarray], batch_size: int = _ENTRIES_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate tables into larger ones, flushing once `batch_size` entries are buffered."""
    buffer, n_entries = [], 0
    for table in tables:
        buffer.append(table)
        n_entries += table.shape[1]
        if n_entries >= batch_size:
            buffer, n_entries = [np.hstack(buffer)], 0
            yield buffer.pop()
    if buffer:
        buffer = [np.hstack(buffer)]
        yield buffer.pop()


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def iter_tables(batches: Batches) -> Iterator[np.ndarray]:
    """Convert batches of non-null integer rows to tables of bounded size."""
    return coalesce_tables(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def from_rows(
    df: DataFrame, partition_fn: Callable[[np.ndarray], pa.RecordBatch]
) -> DataFrame:
    """Convert non-null integer rows to blocks using `partition_fn`."""
    return map_batches(
        df, lambda batches: map(partition_fn, iter_tables(batches)), SCHEMA
    )


def to_rows(
    blocks: DataFrame, transform_fn: TableTransform, column_names: Sequence[str]
) -> DataFrame:
    """Apply `transform_fn` to each block's table and return integer rows with `column_names`."""
    return transform(
        blocks,
        lambda table: _to_row_batch(transform_fn(table), column_names),
        _build_schema(column_names),
    )


def sum_by_key(blocks: DataFrame, aggregate_fn: TableTransform = summed) -> DataFrame:
    """Sum entries by key and return one block per shard."""
    return _aggregate_shards(
        blocks,
        aggregate_fn,
        lambda shard, table: _to_block_batch([shard], [pack(table)]),
        SCHEMA,
    )


def sum_to_rows(blocks: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Sum entries by key and return one integer row per key, with `column_names`."""
    return _aggregate_shards(
        blocks,
        summed,
        lambda _, table: _to_row_batch(table, column_names),
        _build_schema(column_names),
    )


def transform(
    blocks: DataFrame,
    transform_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = SCHEMA,
) -> DataFrame:
    """Apply `transform_fn` to each block's table."""

    def apply(batches: Batches) -> Batches:
        return (transform_fn(unpack(row["block"])) for row in iter_rows(batches))

    return map_batches(blocks, apply, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one index per key in key order, the indices of duplicates, and their keys' ranks."""
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[find_run_starts(keys[order])] = False
    duplicates = np.flatnonzero(is_duplicate)
    return (
        order[~is_duplicate],
        order[duplicates],
        duplicates - np.arange(len(duplicates)) - 1,
    )


def _aggregate_shards(
    blocks: DataFrame,
    aggregate_fn: TableTransform,
    finalize_fn: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Aggregate and finalize each shard in a single step to avoid a second Python worker."""

    def aggregate_shard(rows: Iterable[dict]) -> np.ndarray:
        acc = []
        for table in coalesce_tables(unpack(row["block"]) for row in rows):
            acc = [aggregate_fn(np.hstack([acc.pop(), table]) if acc else table)]
        return acc.pop()

    def aggregate_partition(batches: Batches) -> Batches:
        for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            yield finalize_fn(shard, aggregate_shard(rows))

    partitioned = blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), F.col("shard")
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard"), aggregate_partition, schema
    )


def _build_schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in column_names)


def _to_row_batch(table: np.ndarray, column_names: Sequence[str]) -> pa.RecordBatch:
    return pa.record_batch(list(table), list(column_names))


def _to_block_batch(shards: list[int], packed: Iterable[bytes]) -> pa.RecordBatch:
    blocks = pa.array(packed, pa.binary())
    return pa.record_batch({"shard": pa.array(shards, pa.int32()), "block": blocks})
