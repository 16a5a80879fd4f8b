"""Detect short test items inside long documents using size-partitioned MinHash.

MinHash finds sets with high Jaccard similarity, but an item fully contained in a long document has
very low similarity to it. As in LSH Ensemble (Zhu et al. 2016), the indexed sets are therefore
partitioned by size. Each partition converts the containment threshold into a similarity bound,
which determines its number of hash functions. Documents are matched against each partition in
chunks of that partition's size, so the bound holds for any document length. Every candidate is
then verified against the shingles of the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import create_local_df, union_all
from daybook.llm.arrays import (
    lengths_to_offsets,
    enumerate_runs,
    concat_ranges,
    splitmix64,
)
from daybook.llm.documents import select_id_and_text, to_valid_utf8, exclude_by_ids
from daybook.llm.words import bare_words
from daybook.llm.workers import Batches, map_text_batches
from daybook.operators.ordered import with_exclusive_prefix_sum
from daybook.scratch import materialize

_ITEMS_SCHEMA = "item_id long, piece int, shingles array<long>, signature array<long>"
_MATCHES_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long"
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and the maximum MinHash false-negative rate at the containment threshold."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        rates_valid = 0 < self.min_containment <= 1 and 0 < self.miss_rate < 1
        if self.shingle_words < 1 or not rates_valid:
            raise ValueError(f"impossible parameters: {self}")

    def n_hashes(self, chunk_size: int) -> int:
        """Return the signature length for items with (`chunk_size` / 2, `chunk_size`] shingles.

        A shared shingle has the minimum hash of both its item and its chunk with probability at
        least 1 / (item_size + chunk_size). These events are mutually exclusive, regardless of where
        the shingles occur.
        """
        item_size = chunk_size // 2 + 1
        similarity = self.min_containment * item_size / (item_size + chunk_size)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-similarity))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    search: SearchConfig = SearchConfig(),
    index_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return (doc_id, item_id, shared_shingles, item_shingles, containment) for leaked items.

    `items` has an integer `item_id` and a `text`. Containment is the fraction of an item's distinct
    word shingles found in the document, ignoring case and punctuation. The documents are never
    shuffled. Items are indexed in blocks of `index_bytes`, with one document scan per block.

    On either side, a text that is null or shorter than a shingle never matches, since a few words
    are not evidence of a leak. Items are deduplicated, but documents are not. Ids may be null.
    """
    spark = docs.sparkSession
    unique_items = items.select(
        F.col("item_id").cast("long"), to_valid_utf8().alias("text")
    ).distinct()
    signatures = materialize(
        map_text_batches(
            unique_items,
            partial(_compute_item_signatures, search=search),
            _ITEMS_SCHEMA,
        )
    )
    blocks = [signatures.rows] if signatures.n_rows else []
    if signatures.n_bytes > index_bytes:
        row_bytes = 8 * (F.size("shingles") + F.size("signature") + 2)
        with_row_ids = signatures.rows.withColumn(
            "row", F.monotonically_increasing_id()
        )
        with_offsets = materialize(
            with_exclusive_prefix_sum(with_row_ids, ["row"], row_bytes, "start"),
            end=F.max("start"),
        )
        starts = range(0, with_offsets.metrics["end"] + 1, index_bytes)
        blocks = [
            with_offsets.rows.filter(F.col("start").between(n, n + index_bytes - 1))
            for n in starts
        ]

    matches = [create_local_df(spark, [], _MATCHES_SCHEMA)]
    for block in blocks:
        if table := block.toArrow():
            index = spark.sparkContext.broadcast(_Index.of(table))
            match_fn = partial(_match_documents, index=index, search=search)
            matches.append(
                materialize(
                    map_text_batches(
                        select_id_and_text(docs), match_fn, _MATCHES_SCHEMA
                    )
                ).rows
            )
            index.destroy()
    return union_all(matches).withColumn(
        "containment", F.expr("shared_shingles / item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, along with any rows that share their `doc_id`."""
    return exclude_by_ids(docs, find_leaks(docs, items, search))


@dataclass(frozen=True)
class _Partition:
    """Sorted min-hashes of the items in one size class, each mapped to its item."""

    piece: int
    min_hashes: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    @staticmethod
    def of(chunk_size: int, items: np.ndarray, signatures: pa.ListArray) -> _Partition:
        hashes = signatures.flatten().to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[_low_bits(hashes)] = True
        return _Partition(
            chunk_size, hashes[order], items[order // len(signatures[0])], prefilter
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that match a min-hash of any item."""
        candidates = np.flatnonzero(self.sieve[_low_bits(hashes)])
        nearest = self.min_hashes.take(
            self.min_hashes.searchsorted(hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def items_with(self, hashes: np.ndarray) -> np.ndarray:
        starts, stops = (
            self.min_hashes.searchsorted(hashes, side) for side in ("left", "right")
        )
        return self.items[concat_ranges(starts, stops)]


@dataclass(frozen=True)
class _Index:
    item_ids: pa.Array
    shingles: np.ndarray
    bounds: np.ndarray
    partitions: list[_Partition]

    @staticmethod
    def of(items: pa.Table) -> _Index:
        chunk_sizes = items["piece"].to_numpy()
        shingles, signatures = (
            items[name].combine_chunks() for name in ("shingles", "signature")
        )
        partitions = [
            _Partition.of(
                size,
                np.flatnonzero(chunk_sizes == size),
                signatures.filter(chunk_sizes == size),
            )
            for size in np.unique(chunk_sizes).tolist()
        ]
        hashes = shingles.flatten().to_numpy().view(np.uint64)
        offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
        return _Index(items["item_id"].combine_chunks(), hashes, offsets, partitions)

    def overlaps(
        self, items: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's number of shingles found in `shingles`, and its total shingle count."""
        starts = self.bounds[items]
        stops = self.bounds[items + 1]
        item_shingles = self.shingles[concat_ranges(starts, stops)]
        doc_shingles = np.sort(shingles)
        is_shared = (
            doc_shingles.take(doc_shingles.searchsorted(item_shingles), mode="clip")
            == item_shingles
        )
        sizes = stops - starts
        return (
            np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64),
            sizes,
        )


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (2**_PREFILTER_BITS - 1)


def _hash_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each of which permutes the 64-bit shingle hashes."""
    return splitmix64(np.arange(1, count + 1)) | np.uint64(1)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, in order, and the offsets that delimit each text."""
    words = bare_words(texts)
    hashes = words.hashes()[words.codes]
    counts = np.maximum(words.lengths - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    combined = sum(
        hashes[starts + n] * multiplier
        for n, multiplier in enumerate(_hash_multipliers(width))
    )
    return splitmix64(combined), lengths_to_offsets(counts)


def _compute_item_signatures(batch: pa.RecordBatch, search: SearchConfig) -> Batches:
    shingles, offsets = _hash_shingles(batch["text"], search.shingle_words)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    shingle_sets = [
        np.unique(shingles[offsets[n] : offsets[n + 1]]) for n in nonempty_idx
    ]
    chunk_sizes = [
        1 << (len(shingle_set) - 1).bit_length() for shingle_set in shingle_sets
    ]
    signatures = [
        np.outer(_hash_multipliers(search.n_hashes(chunk_size)), shingle_set).min(
            axis=1
        )
        for shingle_set, chunk_size in zip(shingle_sets, chunk_sizes)
    ]
    list_arrays = (
        pa.array([values.view(np.int64) for values in column], pa.list_(pa.int64()))
        for column in (shingle_sets, signatures)
    )
    columns = [
        batch["item_id"].take(nonempty_idx),
        pa.array(chunk_sizes, pa.int32()),
        *list_arrays,
    ]
    yield pa.record_batch(columns, ["item_id", "piece", "shingles", "signature"])


def _find_candidates(
    shingles: np.ndarray, offsets: np.ndarray, partition: _Partition, n_hashes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (document, items) for items that share a min-hash with a chunk of the document."""
    chunk_docs, chunk_idx = enumerate_runs(-(-np.diff(offsets) // partition.piece))
    chunk_starts = offsets[chunk_docs] + chunk_idx * partition.piece
    permuted = np.empty_like(shingles)
    docs = []
    hashes = []
    for multiplier in _hash_multipliers(n_hashes):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), chunk_starts
        )
        hits = partition.holds(min_hashes)
        docs.append(chunk_docs[hits])
        hashes.append(min_hashes[hits])
    docs = np.concatenate(docs)
    hashes = np.concatenate(hashes)
    order = np.argsort(docs)
    unique_docs, starts = np.unique(docs[order], return_index=True)
    for doc, doc_hashes in zip(
        unique_docs.tolist(), np.split(hashes[order], starts[1:])
    ):
        yield doc, np.unique(partition.items_with(np.unique(doc_hashes)))


def _match_documents(
    batch: pa.RecordBatch, index: Broadcast[_Index], search: SearchConfig
) -> Batches:
    shingles, offsets = _hash_shingles(batch["text"], search.shingle_words)
    matches = [np.zeros((4, 0), np.int64)]
    for partition in index.value.partitions:
        n_hashes = search.n_hashes(partition.piece)
        for doc, items in _find_candidates(shingles, offsets, partition, n_hashes):
            n_shared, sizes = index.value.overlaps(
                items, shingles[offsets[doc] : offsets[doc + 1]]
            )
            is_match = n_shared / sizes >= search.min_containment
            matches.append(
                np.stack([np.full_like(items, doc), items, n_shared, sizes])[
                    :, is_match
                ]
            )
    docs, items, n_shared, sizes = np.hstack(matches)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(docs),
            "item_id": index.value.item_ids.take(items),
            "shared_shingles": n_shared,
            "item_shingles": sizes,
        }
    )
