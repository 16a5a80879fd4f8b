"""Score documents with distributed n-gram language models.

With interpolated smoothing, a text's log-probability is a sum of one weight per n-gram: its gain
over the lower-order n-gram, plus its backoff weight as a context. Unseen n-grams have zero weight.
Scoring therefore reduces to a join between the documents' n-grams and the model shards.

The weights of the most frequent n-grams are broadcast, which keeps hot keys out of that join. A
Bloom filter of the remaining n-grams is also broadcast, to skip most lookups that would miss. Both
are bounded in size, and neither affects the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.llm import blocks
from daybook.llm.arrays import lengths_to_offsets, enumerate_runs, splitmix64
from daybook.llm.documents import select_id_and_text
from daybook.llm.words import words_and_marks
from daybook.llm.workers import (
    Batches,
    map_batches,
    map_text_batches,
    rebatch_by_text_size,
)
from daybook.scratch import MaterializedTable, materialize_and_free_shuffles

# An n-gram key bit-packs its word ids into one integer, last word in the low bits. Ids are never 0.
WORD_BITS = 21
MAX_ORDER = 63 // WORD_BITS
BEGIN, END, UNKNOWN, _FIRST_WORD = range(1, 5)
MAX_WORDS = 2**WORD_BITS - _FIRST_WORD
# Rare words (beyond the limit) and n-grams containing them are keyed by a hash with this bit set.
RARE_BIT = -(2**63)
# Weights are fixed-point integers, so sums do not depend on the summation order.
UNITS_PER_BIT = 2**16
# An n-gram is common if its relative frequency exceeds 1 / COMMON_GRAMS, which caps their number.
COMMON_GRAMS = 2**21

_MIN_COMMON_COUNT = 3
_FILTER_BITS_PER_GRAM = 16
_MAX_FILTER_BITS = 2**28
_RARE_PER_SLOT = 4
_MAX_SLOTS = 2**21
_SLOT_SHIFTS = (40, 46, 52)
# Bytes of text served by one shard replica per scoring pass.
_TEXT_BYTES_PER_COPY = 32 * 2**20
_LAST_WORD = 2**WORD_BITS - 1
_LAST_PAIR = 2 ** (2 * WORD_BITS) - 1
_NULL_ID = np.iinfo(np.int64).min
_MODEL, _QUESTIONS, _SUMS = range(3)


@dataclass(frozen=True)
class Vocabulary:
    """A bounded-memory mapping from lowercased words and punctuation marks to ids.

    Words with at least `listed_from` occurrences are indexed in `hashes` by descending frequency.
    The remaining `n_rare` words are stored only in a Bloom filter, and a word that matches it gets
    a negative id derived from its hash. All other words map to `UNKNOWN`.
    """

    hashes: pd.Index
    listed_from: int
    n_rare: int
    rare_filter: np.ndarray | None

    @staticmethod
    def of(texts: DataFrame, min_count: int, max_words: int) -> Vocabulary:
        """Build from words with at least `min_count` occurrences, indexing up to `max_words`."""
        counts = word_counts(texts, min_count)
        vocabulary = Vocabulary.of_counts(counts, max_words)
        counts.discard()
        return vocabulary

    @staticmethod
    def of_counts(counts: MaterializedTable, max_words: int) -> Vocabulary:
        """Build from all (word, count) rows, indexing up to `max_words` words."""
        if not 0 <= max_words <= MAX_WORDS:
            raise ValueError(f"at most {MAX_WORDS} words can be broadcast")
        # The histogram is safe to collect: n words yield fewer than sqrt(2n) distinct counts.
        n_excess = counts.n_rows - max_words
        histogram = counts.rows.groupBy("count").count()
        listed_from = n_rare = 0
        for count, n_words in sorted(histogram.collect()) if n_excess > 0 else ():
            listed_from, n_rare = count + 1, n_rare + n_words
            if n_rare >= n_excess:
                break
        is_listed = F.col("count") >= listed_from
        listed = counts.rows.where(is_listed).toArrow()
        ranked = listed.sort_by([("count", "descending"), ("word", "ascending")])
        rare_filter = (
            _word_filter(counts.rows.where(~is_listed), n_rare) if n_rare else None
        )
        return Vocabulary(
            pd.Index(ranked["word"].to_numpy()), listed_from, n_rare, rare_filter
        )

    @property
    def n_ids(self) -> int:
        """The number of non-negative ids."""
        return _FIRST_WORD + len(self.hashes)

    @property
    def n_outcomes(self) -> int:
        """The number of tokens a model can predict: all words, `UNKNOWN` and `END`."""
        return self.n_ids + self.n_rare - END

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count (including `END`) and the n-gram ending at each token.

        Each n-gram is a column of word ids in reverse order, starting with its last word.
        """
        words = words_and_marks(texts)
        hashes = words.hashes().view(np.int64)
        ranks = self.hashes.get_indexer(hashes)
        ids = np.where(ranks < 0, UNKNOWN, ranks + _FIRST_WORD)
        if self.n_rare:
            slots = self.rare_filter[hashes % len(self.rare_filter)]
            is_rare = ranks < 0
            for shift in _SLOT_SHIFTS:
                is_rare &= slots >> (hashes >> shift & 63) & 1 == 1
            ids[is_rare] = hashes[is_rare] | RARE_BIT
        grams = [np.insert(ids[words.codes], words.bounds[1:], END)]
        lengths = words.lengths + 1
        for _ in range(1, order):
            grams.append(np.roll(grams[-1], 1))
            grams[-1][lengths_to_offsets(lengths)[:-1]] = BEGIN
        return lengths, np.stack(grams)


@dataclass(frozen=True)
class Models:
    """The weights of one or more models that share a vocabulary.

    `word_weights` has one row per model and one column per id. `shards` has up to two blocks per
    shard, whose rows are the n-gram key (two or more words), its training count, and one weight per
    model. The blocks also store rare words, with weights relative to `UNKNOWN`. They are produced
    by `deal` and stored in `n_shards` buckets.
    `n_grams` and `total_count` are upper bounds on the number of entries and the sum of the counts.
    """

    names: Sequence[str]
    order: int
    vocabulary: Broadcast[Vocabulary]
    word_weights: np.ndarray
    shards: DataFrame
    n_shards: int
    n_grams: int
    total_count: int

    @property
    def common_from(self) -> int:
        """The minimum count at which an n-gram's weights are broadcast."""
        return max(self.total_count // COMMON_GRAMS + 1, _MIN_COMMON_COUNT)


def word_counts(texts: DataFrame, min_count: int) -> MaterializedTable:
    """Return (word, count) for each word hash with at least `min_count` occurrences."""
    return materialize_and_free_shuffles(
        map_text_batches(texts.select("text"), _count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )


def quantize_bits(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits * UNITS_PER_BIT).astype(np.int64)


def encode_gram_keys(grams: np.ndarray) -> np.ndarray:
    """Encode each column of word ids as an integer key. Shorter n-grams may be zero-padded."""
    keys = grams[0]
    rare_cols = np.flatnonzero((grams < 0).any(axis=0))
    for lag, prev_ids in enumerate(grams[1:], 1):
        to_hash = rare_cols[
            ((prev_ids[rare_cols] | keys[rare_cols]) < 0) & (prev_ids[rare_cols] != 0)
        ]
        hashes = splitmix64(
            splitmix64(keys[to_hash]) + prev_ids[to_hash].view(np.uint64)
        )
        keys = prev_ids << (WORD_BITS * lag) | keys
        keys[to_hash] = hashes.view(np.int64) | RARE_BIT
    return keys


def summed(table: np.ndarray, order: int) -> np.ndarray:
    """Sum entries by n-gram. The first `order` rows of `table` are word ids."""
    return blocks.summed(table, encode_gram_keys(table[:order]), order)


def deal(table: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Partition a table keyed by n-gram into blocks for the model shards."""
    return blocks.deal(table, n_shards, _get_shard_keys(table[0]), _pack)


def sum_by_gram(shard_blocks: DataFrame) -> DataFrame:
    """Merge the blocks from `deal` into one per shard, summing entries by n-gram."""
    return blocks.sum_by_key(
        shard_blocks, lambda table: blocks.summed(table, _pack_word_ids(table), 3)
    )


def compute_cross_entropies(
    docs: DataFrame,
    models: Models,
    extra_bigrams: DataFrame | None = None,
    n_splits: int = 1,
) -> DataFrame:
    """Return (doc_id, n_tokens) and each model's loss in bits per token, in a column named for it.

    The result has one row per `doc_id`: rows with the same id, including null, are scored together.
    `extra_bigrams` (doc_id, word, context) holds word id pairs to score in addition to the texts.
    Documents are scored in `n_splits**2` sequential passes, so that disk usage is limited to the
    n-grams of a single pass.
    """
    texts = select_id_and_text(docs)
    summary = docs.sparkSession.sparkContext.broadcast(_ModelSummary.of(models))
    build_requests = partial(
        _ask, vocabulary=models.vocabulary, summary=summary, order=models.order
    )
    build_bigram_requests = partial(_build_lookup_requests, n_shards=models.n_shards)
    n_docs, n_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_parts = n_splits**2
    n_replicas = n_bytes // (n_parts * models.n_shards * _TEXT_BYTES_PER_COPY) + 1
    part_sums = []
    for part in range(n_parts):
        in_part = F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)) == part
        requests = map_batches(
            texts.where(in_part), build_requests, f"{blocks.SCHEMA}, kind int"
        )
        if extra_bigrams is not None:
            bigrams = extra_bigrams.where(in_part).withColumn(
                "doc_id", F.ifnull("doc_id", F.lit(_NULL_ID))
            )
            requests = requests.union(
                blocks.from_rows(bigrams, build_bigram_requests).select(
                    "*", F.lit(_QUESTIONS)
                )
            )
        part_sums.append(
            materialize_and_free_shuffles(
                _sum_document_weights(
                    requests, models, n_replicas, blocks.get_shard_count(n_docs)
                )
            ).rows
        )
    n_tokens = F.sum("n_tokens")
    losses = (
        (-F.sum(name) / n_tokens / UNITS_PER_BIT).alias(name) for name in models.names
    )
    scores = (
        union_all(part_sums).groupBy("doc_id").agg(n_tokens.alias("n_tokens"), *losses)
    )
    return scores.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID)))


def _sum_document_weights(
    requests: DataFrame, models: Models, n_replicas: int, n_doc_shards: int
) -> DataFrame:
    shards = models.shards.withColumn("kind", F.lit(_MODEL))
    n_buckets = models.n_shards * n_replicas
    if n_replicas > 1:
        # When the text is much larger than the model, salt the requests across shard replicas.
        base = F.col("shard") * n_replicas
        requests = requests.withColumn(
            "shard", base + F.spark_partition_id() % n_replicas
        )
        replicas = shards.withColumn(
            "shard", F.explode(F.sequence(base, base + n_replicas - 1))
        )
        shards = replicas.repartition(n_buckets, "shard")
    # Both sides are co-partitioned, so the window does not reshuffle the shards.
    colocated = (
        requests.repartition(n_buckets, "shard")
        .unionByName(shards)
        .withColumn(
            "is_asked", F.max("kind").over(Window.partitionBy("shard")) != _MODEL
        )
        .where("is_asked")
        .sortWithinPartitions("shard", "kind")
    )
    process_requests = partial(
        _process_lookup_requests, len(models.names), models.common_from, n_doc_shards
    )
    partial_sums = map_batches(colocated, process_requests, blocks.SCHEMA)
    return blocks.sum_to_rows(partial_sums, ["doc_id", "n_tokens", *models.names])


@dataclass(frozen=True)
class _ModelSummary:
    """Model data broadcast to every task. The last column of `common_weights` is zero."""

    word_weights: np.ndarray
    common: pd.Index
    common_weights: np.ndarray
    filters: np.ndarray

    @staticmethod
    def of(models: Models) -> _ModelSummary:
        n_bits = min(_FILTER_BITS_PER_GRAM * models.n_grams, _MAX_FILTER_BITS)
        filters = np.zeros(
            (models.n_shards, n_bits // (8 * models.n_shards) + 1), np.uint8
        )
        summarize = partial(
            _summarize, min_count=models.common_from, n_bits=8 * filters.shape[1]
        )
        summaries = map_batches(
            models.shards, summarize, "shard long, common binary, filter binary"
        )
        tables = [np.zeros((2 + len(models.names), 0), np.int64)]
        for shard, common, bits in summaries.collect():
            tables.append(blocks.unpack(common))
            filters[shard] |= np.frombuffer(bits, np.uint8)
        return _ModelSummary(
            models.word_weights, *_build_index(np.hstack(tables)), filters
        )

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        n_shards, n_bytes = self.filters.shape
        shards = blocks.hash_to_shard(splitmix64(_get_shard_keys(grams)), n_shards)
        bits = shards * (8 * n_bytes) + _filter_bit(splitmix64(grams), 8 * n_bytes)
        return (
            self.filters.take(bits.view(np.int64) >> 3) >> (bits & 7).astype(np.uint8)
            & 1
            == 1
        )


def _word_filter(words: DataFrame, n_words: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each `word` hash sets a few bits of a single slot."""
    slots = np.zeros(min(n_words // _RARE_PER_SLOT + 1, _MAX_SLOTS), np.int64)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(word, {shift}) & 63))" for shift in _SLOT_SHIFTS
    )
    by_slot = words.groupBy(F.pmod("word", F.lit(len(slots))))
    slot_masks = by_slot.agg(F.bit_or(F.expr(" | ".join(bit_exprs)))).toArrow()
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return slots


def _get_shard_keys(grams: np.ndarray) -> np.ndarray:
    """Return shard keys. A trigram without rare words is co-located with its suffix bigram."""
    return np.where(grams < 0, grams, grams & _LAST_PAIR)


def _pack(table: np.ndarray) -> bytes:
    """Serialize a table, splitting n-gram keys into word ids, which are small and repetitive."""
    grams = table[0]
    ids = [grams & _LAST_WORD, grams >> WORD_BITS & _LAST_WORD, grams >> 2 * WORD_BITS]
    return blocks.pack([*ids, *table[1:]])


def _unpack(block: bytes) -> np.ndarray:
    table = blocks.unpack(block)
    table[2] = _pack_word_ids(table)
    return table[2:]


def _pack_word_ids(ids: np.ndarray) -> np.ndarray:
    return ids[2] << 2 * WORD_BITS | ids[1] << WORD_BITS | ids[0]


def _filter_bit(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return blocks.hash_to_shard(hashes << 32, n_bits)


def _build_index(table: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Return the n-gram index and weights, with a trailing zero column for misses (index -1)."""
    return pd.Index(table[0]), np.pad(table[2:], ((0, 0), (0, 1)))


def _count_words(batch: pa.RecordBatch) -> Batches:
    words = words_and_marks(batch["text"])
    hashes = words.hashes().view(np.int64)
    yield pa.record_batch({"word": hashes, "count": np.bincount(words.codes)})


def _summarize(batches: Batches, min_count: int, n_bits: int) -> Batches:
    for row in blocks.iter_rows(batches):
        table = _unpack(row["block"])
        is_common = table[1] >= min_count
        bits = np.zeros(n_bits, bool)
        bits[_filter_bit(splitmix64(table[0, ~is_common]), n_bits)] = True
        yield pa.record_batch(
            {
                "shard": [row["shard"]],
                "common": [blocks.pack(table[:, is_common])],
                "filter": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )


def _ask(
    batches: Batches,
    vocabulary: Broadcast[Vocabulary],
    summary: Broadcast[_ModelSummary],
    order: int,
) -> Batches:
    """Sum the broadcast weights locally and emit shard lookup requests for the rest."""
    model_summary, pending_sums = summary.value, []

    def iter_requests() -> Iterator[np.ndarray]:
        for batch in rebatch_by_text_size(batches):
            doc_ids = batch["doc_id"].fill_null(_NULL_ID).to_numpy()
            local_sums, requests = _look_up_weights(
                doc_ids, *vocabulary.value.grams(batch["text"], order), model_summary
            )
            # Shards only forward partial sums, so they can all be routed to any one shard.
            pending_sums.append(
                blocks.deal(
                    local_sums,
                    len(model_summary.filters),
                    np.full_like(doc_ids, doc_ids.sum()),
                )
            )
            yield requests

    def with_kind(shard_blocks: pa.RecordBatch, kind: int) -> pa.RecordBatch:
        return shard_blocks.append_column(
            "kind", pa.array([kind] * len(shard_blocks), pa.int32())
        )

    for shard_blocks in map(
        partial(deal, n_shards=len(model_summary.filters)),
        blocks.coalesce_tables(iter_requests()),
    ):
        yield with_kind(shard_blocks, _QUESTIONS)
        while pending_sums:
            yield with_kind(pending_sums.pop(), _SUMS)


def _look_up_weights(
    doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, summary: _ModelSummary
) -> tuple[np.ndarray, np.ndarray]:
    """Return partial sums (doc_id, length, broadcast weights) and requests (n-gram, doc_id)."""
    starts, (doc_indices, _) = lengths_to_offsets(lengths)[:-1], enumerate_runs(lengths)
    is_rare = ids[0] < 0
    word_weights = summary.word_weights.take(np.where(is_rare, UNKNOWN, ids[0]), axis=1)
    sums = np.add.reduceat(word_weights, starts, axis=1)
    requests = [np.stack([ids[0, is_rare], doc_ids[doc_indices[is_rare]]])]
    needs_lookup = np.ones(len(doc_indices), bool)
    for n_words in range(len(ids), 1, -1):
        grams = encode_gram_keys(ids[:n_words])
        positions = summary.common.get_indexer(grams)
        sums += np.add.reduceat(
            summary.common_weights.take(positions, axis=1), starts, axis=1
        )
        misses = np.flatnonzero((positions < 0) & needs_lookup)
        misses = misses[summary.may_hold(grams[misses])]
        requests.append(np.stack([grams[misses], doc_ids[doc_indices[misses]]]))
        # A trigram lookup also covers its co-located suffix bigram.
        needs_lookup[misses] = grams[misses] < 0
    return np.vstack([doc_ids, lengths, sums]), np.hstack(requests)


def _build_lookup_requests(table: np.ndarray, n_shards: int) -> pa.RecordBatch:
    return deal(np.stack([encode_gram_keys(table[1:]), table[0]]), n_shards)


def _process_lookup_requests(
    n_models: int, common_from: int, n_doc_shards: int, batches: Batches
) -> Batches:
    """Resolve the lookup requests that follow each shard's model blocks into per-document sums."""

    def process_shard(rows: Iterator[dict]) -> Iterator[np.ndarray]:
        # Default to an empty table, since a shard without n-grams has no model block.
        shard = np.zeros((2 + n_models, 0), np.int64)
        for kind, group in groupby(rows, itemgetter("kind")):
            packed = map(itemgetter("block"), group)
            if kind == _MODEL:
                shard = np.hstack(list(map(_unpack, packed)))
            elif kind == _QUESTIONS:
                yield from _resolve_shard_lookups(
                    shard, map(_unpack, packed), common_from
                )
            else:
                yield from map(blocks.unpack, packed)

    by_shard = groupby(blocks.iter_rows(batches), itemgetter("shard"))
    sums = blocks.coalesce_tables(
        table for _, rows in by_shard for table in process_shard(rows)
    )
    return (blocks.deal(blocks.summed(table), n_doc_shards) for table in sums)


def _resolve_shard_lookups(
    shard: np.ndarray, requests: Iterator[np.ndarray], common_from: int
) -> Iterator[np.ndarray]:
    """Yield partial sums (doc_id, zero length, weights) for the n-grams requested from a shard."""
    gram_index, weights = _build_index(shard)
    # A trigram lookup includes its suffix bigram, unless that was already added from the broadcast.
    bigram_weights = weights * np.append(shard[1] < common_from, False)
    for keys, doc_ids in blocks.coalesce_tables(requests, blocks.ENTRIES_IN_CACHE):
        matched_weights = weights.take(gram_index.get_indexer(keys), axis=1)
        bigrams = np.where(keys > _LAST_PAIR, keys & _LAST_PAIR, 0)
        matched_weights += bigram_weights.take(gram_index.get_indexer(bigrams), axis=1)
        starts = blocks.find_run_starts(doc_ids)
        sums = np.vstack(
            [
                doc_ids[starts],
                0 * starts,
                np.add.reduceat(matched_weights, starts, axis=1),
            ]
        )
        yield sums.compress(sums[2:].any(axis=0), axis=1)
