"""Compute n-gram weights from n-gram counts and their marginals (per-word sums).

Marginals of in-vocabulary words are broadcast. Only n-grams with a rare word are expanded to rows
and joined with the full marginals table. A count table starts with the word id and the context id.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm import blocks, ngrams
from daybook.llm.ngrams import BEGIN, END, UNKNOWN, Vocabulary
from daybook.operators.joins import join_with_known_size
from daybook.scratch import (
    MaterializedTable,
    materialize_and_free_shuffles,
    materialize,
    materialize_bucketed,
)


class Smoothing(ABC):
    """Smoothing formulas that apply to each entry independently, with one weight row per model."""

    # Row names for `entries`. The first `n_words` are word ids, followed by the occurrence count.
    fields: Sequence[str]
    n_words: int

    @abstractmethod
    def entries(self, counts: np.ndarray) -> np.ndarray:
        """Return the n-grams in a shard that need a weight."""

    @abstractmethod
    def weigh_words(self, marginals: np.ndarray) -> np.ndarray:
        """Compute word weights from the words' marginals."""

    @abstractmethod
    def weigh_grams(
        self,
        grams: np.ndarray,
        word_marginals: np.ndarray,
        context_marginals: np.ndarray,
    ) -> np.ndarray:
        """Compute n-gram weights from the marginals of their last and second-to-last words."""


def partition_by_word(
    word_counts: np.ndarray, context_counts: np.ndarray, n_words: int
) -> pa.RecordBatch:
    """Aggregate counts into blocks of (word, word sums, context sums), partitioned by word."""
    word_sums = blocks.summed(word_counts)
    context_sums = blocks.summed(context_counts)
    # Each word is the context of the next token. END has no next token, so it uses BEGIN's sums.
    start_context = context_sums[:, context_sums[0] == BEGIN]
    start_context[0] = END
    context_sums = np.insert(
        np.hstack([context_sums, start_context]), [1] * (len(word_sums) - 1), 0, axis=0
    )
    word_sums = np.pad(word_sums, ((0, len(context_sums) - len(word_sums)), (0, 0)))
    return blocks.deal(
        blocks.summed(np.hstack([word_sums, context_sums])),
        blocks.get_shard_count(n_words),
    )


def compute_weights(
    counts: DataFrame,
    marginals: MaterializedTable,
    smoothing: Smoothing,
    vocab: Vocabulary,
    n_shards: int,
) -> tuple[np.ndarray, DataFrame]:
    """Build word weights and shards from `marginals` (word, ...) and `counts` sharded by bigram."""
    vocab_marginals = np.zeros((len(marginals.rows.columns) - 1, vocab.n_ids), np.int64)
    packed = blocks.from_rows(
        marginals.rows.filter("word >= 0"), partial(blocks.deal, n_shards=n_shards)
    )
    unseen_weights = smoothing.weigh_words(vocab_marginals[:, :1])
    word_weights = np.repeat(unseen_weights, vocab.n_ids, axis=1)
    for row in packed.collect():
        table = blocks.unpack(row["block"])
        vocab_marginals[:, table[0]] = table[1:]
        word_weights[:, table[0]] = smoothing.weigh_words(table[1:])
    vocab_marginals = vocab_marginals.astype(np.min_scalar_type(vocab_marginals.max()))
    marginals_bc = counts.sparkSession.sparkContext.broadcast(vocab_marginals)

    def compute_chunk_weights(grams: np.ndarray) -> np.ndarray:
        return _compute_gram_weights(
            smoothing,
            grams,
            *(marginals_bc.value.take(ids, axis=1) for ids in grams[:2]),
        )

    def compute_in_vocab_weights(table: np.ndarray) -> pa.RecordBatch:
        n_chunks = table.shape[1] // blocks.ENTRIES_IN_CACHE + 1
        chunks = map(
            compute_chunk_weights,
            np.array_split(_select_entries(table, smoothing, rare=False), n_chunks, 1),
        )
        return ngrams.deal(np.hstack(list(chunks)), n_shards)

    gram_weights = blocks.transform(counts, compute_in_vocab_weights)
    rare_weights = None
    if vocab.n_rare:
        rare_weights = _compute_rare_weights(
            counts, marginals, smoothing, word_weights[:, [UNKNOWN]], n_shards
        )
        gram_weights = gram_weights.union(rare_weights.rows)
    shards = materialize_bucketed(gram_weights, "shard", n_shards)
    marginals_bc.destroy()
    if rare_weights:
        rare_weights.discard()
    return word_weights, shards


def _compute_rare_weights(
    counts: DataFrame,
    marginals: MaterializedTable,
    smoothing: Smoothing,
    unknown_weights: np.ndarray,
    n_shards: int,
) -> MaterializedTable:
    columns = list(smoothing.fields)
    n_fields = len(smoothing.fields)
    rare_grams = materialize(
        blocks.to_rows(
            counts, partial(_select_entries, smoothing=smoothing, rare=True), columns
        )
    )
    joined = rare_grams.rows
    for join_key in smoothing.fields[:2]:
        marginal_columns = [f"{join_key}_{name}" for name in marginals.rows.columns[1:]]
        joined = join_with_known_size(
            joined,
            marginals.rows.toDF(join_key, *marginal_columns),
            [join_key],
            "inner",
            marginals.n_bytes,
        )
        columns = [*columns, *marginal_columns]

    def compute_rare_gram_weights(table: np.ndarray) -> pa.RecordBatch:
        weighted_grams = _compute_gram_weights(
            smoothing, table[:n_fields], *np.split(table[n_fields:], 2)
        )
        return ngrams.deal(weighted_grams, n_shards)

    def compute_rare_word_weights(table: np.ndarray) -> pa.RecordBatch:
        weights = smoothing.weigh_words(table[1:]) - unknown_weights
        return ngrams.deal(np.vstack([table[0], 0 * table[0], weights]), n_shards)

    gram_weights = blocks.from_rows(joined.select(*columns), compute_rare_gram_weights)
    word_weights = blocks.from_rows(
        marginals.rows.filter("word < 0"), compute_rare_word_weights
    )
    shards = materialize_and_free_shuffles(
        ngrams.sum_by_gram(gram_weights.union(word_weights))
    )
    rare_grams.discard()
    return shards


def _select_entries(counts: np.ndarray, smoothing: Smoothing, rare: bool) -> np.ndarray:
    grams = smoothing.entries(counts)
    mask = (grams[: smoothing.n_words] < 0).any(axis=0) == rare
    return grams if mask.all() else grams.compress(mask, axis=1)


def _compute_gram_weights(
    smoothing: Smoothing,
    grams: np.ndarray,
    word_marginals: np.ndarray,
    context_marginals: np.ndarray,
) -> np.ndarray:
    keys = ngrams.encode_gram_keys(grams[: smoothing.n_words])
    counts = grams[smoothing.n_words]
    return np.vstack(
        [keys, counts, smoothing.weigh_grams(grams, word_marginals, context_marginals)]
    )
