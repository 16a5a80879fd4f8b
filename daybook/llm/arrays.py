"""Small NumPy and Arrow routines that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of integers, all different: the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these lengths: the number of its run, and its place in it."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    runs, places = enumerate_runs(stops - starts)
    return starts[runs] + places


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all strings or binary values end to end, and the bounds of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def unflatten_bytes(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
