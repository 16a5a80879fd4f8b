"""Variable-order Markov models over the UTF-8 bytes of short strings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import enumerate_runs, flatten_bytes

# Each n-gram is packed into a big-endian integer. These sentinel bytes never occur in UTF-8.
_BEGIN, _END, _ZERO = b"\xfe", b"\xff", b"\xfd"
MAX_CONTEXT = 7


def count_grams(strings: pa.Array, max_context: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of up to `max_context` + 1 bytes and their counts."""
    values, positions, _ = _add_boundary_markers(strings)
    grams = np.concatenate(
        [
            keys[is_valid]
            for keys, is_valid in _iter_grams(values, positions, max_context)
        ]
    )
    return np.unique(grams, return_counts=True)


@dataclass(frozen=True)
class MarkovModel:
    """A context tree with Witten-Bell smoothing, pruned to the contexts that the counts support.

    Each array has one entry per n-gram, then one for the empty context and one for unknown n-grams.
    """

    max_context: int
    grams: pd.Index
    counts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray

    @staticmethod
    def of(grams: np.ndarray, counts: np.ndarray, max_context: int) -> MarkovModel:
        """Build a model from all n-grams above a count cutoff. Pruned n-grams use backoff."""
        index, root = pd.Index(grams), len(grams)
        contexts = (grams.view(np.uint64) >> 8).view(np.int64)
        parents = np.where(contexts == 0, root, index.get_indexer(contexts))
        transition_counts = counts * (grams != _BEGIN[0])
        child_totals = np.bincount(parents, transition_counts, root + 2)
        n_children = np.maximum(
            np.bincount(parents, transition_counts > 0, root + 2), 1
        )
        totals = np.r_[counts, child_totals[root], 0] + n_children
        return MarkovModel(
            max_context,
            index,
            np.r_[transition_counts, 0, 0],
            totals - child_totals,
            totals,
        )

    def part(self, grams: np.ndarray, extra_entries: pa.Table) -> MarkovModel:
        """Return a model restricted to `grams` plus `extra_entries` (gram, count, escape, total)."""
        rows = self.grams.get_indexer(grams)
        rows = rows[rows >= 0]
        index = pd.Index(
            np.r_[extra_entries["gram"].to_numpy(), self.grams.to_numpy()[rows]]
        )
        stats = {"count": self.counts, "escape": self.escapes, "total": self.totals}
        arrays = (
            np.r_[extra_entries[name].to_numpy(), stats[name][rows], stats[name][-2:]]
            for name in stats
        )
        return MarkovModel(self.max_context, index, *arrays)

    def mean_log_likelihoods(self, strings: pa.Array) -> np.ndarray:
        """Return each string's mean natural log-likelihood per byte, including the end marker."""
        values, positions, offsets = _add_boundary_markers(strings)
        probs = np.full(len(values), 1 / 256)
        contexts = len(self.grams)
        for grams, is_valid in _iter_grams(values, positions, self.max_context):
            rows = np.where(is_valid, self.grams.get_indexer(grams), -1)
            probs = (self.counts[rows] + self.escapes[contexts] * probs) / self.totals[
                contexts
            ]
            contexts = np.roll(rows, 1)
        return np.add.reduceat(np.log(probs) * (positions > 0), offsets[:-1]) / (
            np.diff(offsets) - 1
        )


def _add_boundary_markers(
    strings: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add start and end markers. Return the bytes, their in-string positions and string offsets."""
    delimited = pc.binary_join_element_wise(_BEGIN, strings.cast("binary"), _END, b"")
    data, offsets = flatten_bytes(delimited)
    values = np.frombuffer(data.replace(b"\0", _ZERO), np.uint8).astype(np.int64)
    return values, enumerate_runs(np.diff(offsets))[1], offsets


def _iter_grams(
    values: np.ndarray, positions: np.ndarray, max_context: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-gram ending at each byte and whether it is within one string."""
    grams = 0
    for lag in range(max_context + 1):
        grams = np.roll(values, lag) << (8 * lag) | grams
        yield grams, positions >= lag
