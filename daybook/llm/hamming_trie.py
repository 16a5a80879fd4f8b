"""Self-join of 64-bit fingerprints by Hamming distance, using binary tries.

Trie nodes are traversed in pairs. Each pair counts the bits in which its two paths differ, and is
pruned as soon as that count exceeds the error budget.

The budget increases with depth. Split the bits into d + 1 blocks: if two fingerprints differ in at
most d bits, then for some rotation of the blocks, the first j blocks contain fewer than j
differences for every j (the cycle lemma). There is therefore one trie per starting block, which
allows no errors in its first block, one by the end of its second, and so on. No edge is missed, and
few pairs survive the top levels, where every prefix occurs.

Spark traverses the top levels until a node pair is small enough for a single task to finish.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.llm.workers import Batches, map_batches
from daybook.operators.joins import join_with_known_size
from daybook.scratch import materialize

BITS = 64

# A node pair is keyed by its trie, depth, the smaller of its two paths, and the XOR of those paths.
_NODE_PAIR_KEY = ["trie", "depth", "node", "flips"]
_LEVELS_PER_JOB = 4
_PAIRS_PER_BATCH = 2**15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, pair_size: int
) -> DataFrame:
    """Return spanning edges (source, target) between distinct `fingerprint` values.

    The edges give the same connected components as all pairs within `max_distance`. Each task
    reduces its pairs to a spanning forest, so a dense group produces about one edge per member.
    Node pairs with more than `pair_size` fingerprints are split before they reach a task.
    """
    if not 0 <= max_distance < BITS or pair_size < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and pair_size at least 2"
        )
    block_bits = BITS // (max_distance + 1)
    # The last block takes the leftover bits. That only delays errors, so this budget still holds.
    budget = np.minimum(np.arange(BITS) // block_bits, max_distance)
    paths = F.array(
        *(_rotate_fingerprint(block_bits * trie) for trie in range(max_distance + 1))
    )
    leaves = fingerprints.select(
        "fingerprint", F.posexplode(paths).alias("trie", "path")
    )
    members = _assign_node_pairs(
        leaves.withColumn("flips", F.lit(0).cast("long")), block_bits
    )

    unsigned_order = F.col("path") < 0, "path"
    small_pairs = _split_large_pairs(members, block_bits, budget, pair_size)
    ordered = small_pairs.repartition(*_NODE_PAIR_KEY).sortWithinPartitions(
        *_NODE_PAIR_KEY, *unsigned_order
    )
    return map_batches(
        ordered,
        partial(_build_spanning_forest, budget=budget),
        "source long, target long",
    )


def _rotate_fingerprint(bits: int) -> Column:
    high = F.shiftleft("fingerprint", bits)
    return (
        high.bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - bits))
        if bits
        else high
    )


def _assign_node_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Assign each row its node pair key and flag whether it falls under the lower-valued node."""
    prefix = F.col("path").bitwiseAND(F.lit(-1 << (BITS - depth)).cast("long"))
    node = F.least(prefix, prefix.bitwiseXOR(F.col("flips")))
    pair_columns = {"depth": F.lit(depth), "node": node, "lesser": prefix == node}
    return members.withColumns(pair_columns).select(
        *_NODE_PAIR_KEY, "lesser", "path", "fingerprint"
    )


def _split_large_pairs(
    members: DataFrame, depth: int, budget: np.ndarray, pair_size: int
) -> DataFrame:
    """Split each oversized node pair into the descendant pairs that are within the error budget."""
    small_pairs = []
    while True:
        has_both_nodes = (F.col("flips") == 0) | (F.min("lesser") != F.max("lesser"))
        sizes = members.groupBy(*_NODE_PAIR_KEY).agg(
            F.count("*").alias("size"), has_both_nodes.alias("alive")
        )
        large_pairs = materialize(sizes.filter(F.col("size") > pair_size).drop("size"))
        if not large_pairs.n_rows:
            return union_all([*small_pairs, members])
        flagged = join_with_known_size(
            members, large_pairs.rows, _NODE_PAIR_KEY, "left", large_pairs.n_bytes
        )
        flagged = materialize(flagged.filter("alive IS NOT FALSE")).rows
        small_pairs.append(flagged.filter("alive IS NULL").drop("alive"))

        levels = min(_LEVELS_PER_JOB, BITS - depth)
        depth += levels
        flip_masks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(2**levels - 1)))
        flips = F.col("flips").bitwiseOR(F.shiftleft("turns", BITS - depth))
        descendants = (
            flagged.filter("alive")
            .withColumn("turns", flip_masks)
            .withColumn("flips", flips)
        )
        members = _assign_node_pairs(
            descendants.filter(F.bit_count("flips") <= int(budget[depth - 1])), depth
        )


def _build_spanning_forest(batches: Batches, budget: np.ndarray) -> Batches:
    for members, starts in _rebatch_by_node_pair(batches):
        fingerprints, vertex_ids = np.unique(
            members["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        initial_pairs = _init_node_pairs(members["lesser"].to_numpy(), starts)
        for left, right in _walk(
            members["path"].to_numpy().view(np.uint64), initial_pairs, budget
        ):
            roots = _union_sets(roots, vertex_ids[left], vertex_ids[right])
        has_parent = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "source": fingerprints[has_parent],
                "target": fingerprints[roots][has_parent],
            }
        )


def _rebatch_by_node_pair(batches: Batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted rows on node pair boundaries, yielding the rows and each pair's start index."""
    buffer = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffer, batch])
        keys = np.stack([rows[name].to_numpy() for name in _NODE_PAIR_KEY])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        buffer = rows[starts[-1] :].to_batches()
        if len(starts) > 1:
            yield rows[: starts[-1]], starts[:-1]
    if buffer:
        yield pa.Table.from_batches(buffer), np.zeros(1, np.int64)


def _init_node_pairs(is_lesser: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Build one column per node pair, holding both nodes' row ranges and a zero error count."""
    stops = np.r_[starts[1:], len(is_lesser)]
    n_lesser = np.add.reduceat(is_lesser, starts, dtype=np.int64)
    first_stops = np.where(is_lesser[starts], starts + n_lesser, stops - n_lesser)
    second_starts = np.where(first_stops == stops, starts, first_stops)
    return np.stack([starts, first_stops, second_starts, stops, 0 * starts]).astype(
        np.int32
    )


def _walk(
    paths: np.ndarray, initial_pairs: np.ndarray, budget: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs within the error budget. Each node is a range of the sorted paths."""
    zeros_before = np.zeros((BITS, len(paths) + 1), np.int32)
    for level in range(BITS):
        zeros_before[level, 1:] = np.cumsum(
            ~paths >> np.uint64(BITS - 1 - level) & np.uint64(1)
        )

    stack = [(0, initial_pairs)]
    while stack:
        level, pairs = stack.pop()
        a, a_stop, b, b_stop, _ = pairs
        # Nodes with one leaf each cannot branch further, so compare their full paths directly.
        is_leaf_pair = (a_stop - a == 1) & (b_stop - b == 1)
        left, right = a[is_leaf_pair], b[is_leaf_pair]
        is_match = np.bitwise_count(paths[left] ^ paths[right]) <= budget[-1]
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        a, a_stop, b, b_stop, errors = pairs[:, ~is_leaf_pair]
        zeros = zeros_before[level]
        a_split = a + zeros[a_stop] - zeros[a]
        b_split = b + zeros[b_stop] - zeros[b]
        children = np.hstack(
            [
                np.stack([a, a_split, b, b_split, errors]),
                np.stack([a_split, a_stop, b_split, b_stop, errors]),
                np.stack([a, a_split, b_split, b_stop, errors + 1]),
                np.stack([a_split, a_stop, b, b_split, errors + 1])[:, a != b],
            ]
        )
        a, a_stop, b, b_stop, errors = children
        children = children[:, (a < a_stop) & (b < b_stop) & (errors <= budget[level])]
        for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append((level + 1, children[:, start : start + _PAIRS_PER_BATCH]))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of `left` and `right`, and return each element's root (its set's minimum)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
