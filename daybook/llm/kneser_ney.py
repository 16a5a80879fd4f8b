"""Perplexity-based quality filter trained on trusted text, as in CCNet (Wenzek et al. 2020).

The model uses interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998). Trigrams are
sharded by their first two words, then resharded by their last two. The model keeps that sharding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import blocks, margins, ngrams
from daybook.llm.documents import select_id_and_text, null_safe_join_key
from daybook.llm.ngrams import BEGIN, END, Models, Vocabulary
from daybook.llm.workers import Batches, map_batches, rebatch_by_text_size
from daybook.operators.joins import lookup_join
from daybook.operators.quantiles import exact_quantiles
from daybook.scratch import (
    MaterializedTable,
    materialize_and_free_shuffles,
    materialize,
)

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# A token is about six bytes of text, and its entry is as large as three key/count pairs.
_BYTES_PER_KEY = 2
# Fields of a count array, one per row: three word ids, the occurrence count, and the number of
# words that follow the context 1, 2 and 3+ times. For a trigram, these describe its own context.
# For a bigram, the third id is 0 and they describe the bigram itself as a context.
_COUNT_COLUMNS = ("word", "context", "earlier", "seen", "once", "twice", "often")
_SUM_COLUMNS = ("word", "count", "total", "once", "twice", "often")


def train(
    trusted_docs: DataFrame,
    order: int = 3,
    max_examples: int | None = None,
    max_words: int = ngrams.MAX_WORDS,
) -> Models:
    """Train a model on the deduplicated, untruncated texts of `trusted_docs` (doc_id, text).

    The vocabulary is not pruned: up to `max_words` words are broadcast and rarer ones are joined,
    with identical results. Empty input gives a uniform model. For a quick trial, set
    `max_examples` to sample that many texts by hash.
    """
    if not 1 <= order <= ngrams.MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {ngrams.MAX_ORDER}")
    examples = materialize_and_free_shuffles(
        _select_examples(trusted_docs, max_examples)
    )
    vocab = Vocabulary.of(examples.rows, 1, max_words)
    vocab_bc = trusted_docs.sparkSession.sparkContext.broadcast(vocab)
    n_shards = blocks.get_shard_count(examples.n_bytes // _BYTES_PER_KEY)
    count_fn = partial(
        _count_ngrams, vocabulary=vocab_bc, order=order, n_shards=n_shards
    )
    partial_counts = map_batches(examples.rows, count_fn, blocks.SCHEMA)
    top_order_counts = materialize_and_free_shuffles(
        blocks.sum_by_key(partial_counts, partial(ngrams.summed, order=3))
    )
    examples.discard()
    resharded = blocks.transform(
        top_order_counts.rows, partial(_with_contexts, n_shards=n_shards)
    )
    counts = materialize_and_free_shuffles(
        blocks.sum_by_key(resharded, _sum_by_last_word)
    )
    top_order_counts.discard()

    marginals_fn = partial(_compute_marginals, order=order, n_words=vocab.n_outcomes)
    marginals = materialize_and_free_shuffles(
        blocks.sum_to_rows(blocks.transform(counts.rows, marginals_fn), _SUM_COLUMNS),
        total=F.zeroifnull(F.sum("count")),
        often=F.count_if(F.col("count") >= 3),
        **{f"n{count}": F.count_if(F.col("count") == count) for count in range(1, 5)},
    )
    sizes, bigram_histogram, trigram_histogram, start_context = _compute_totals(
        counts.rows, order
    )
    histograms = (
        [marginals.metrics[f"n{count}"] for count in range(1, 5)],
        bigram_histogram,
        trigram_histogram,
    )
    empty_context = np.array(
        [[marginals.metrics[name]] for name in ("total", "n1", "n2", "often")]
    )
    discounts = np.array([_estimate_discounts(histogram) for histogram in histograms])
    smoothing = _KneserNey(order, discounts, empty_context, vocab.n_outcomes)
    word_weights, shards = margins.compute_weights(
        counts.rows, marginals, smoothing, vocab, n_shards
    )
    counts.discard()
    marginals.discard()
    # The start context and the end token both occur once per text, so END carries that backoff.
    word_weights[:, END] += smoothing.backoff(2, np.array(start_context)[:, None])
    return Models(
        names=["loss"],
        order=order,
        vocabulary=vocab_bc,
        word_weights=word_weights,
        shards=shards,
        n_shards=n_shards,
        n_grams=sizes[0] + vocab.n_rare,
        total_count=sizes[1],
    )


def classify(
    docs: DataFrame, model: Models, keep_share: float = 0.9, n_splits: int = 2
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, threshold, keep) for `docs` (doc_id, text, lang).

    `threshold` is the exact `keep_share` quantile of perplexity within the document's language.
    Documents at or below it are kept. A null language forms its own group.

    Null or blank texts have a null perplexity, are excluded from the quantiles and are not kept.
    Rows with the same `doc_id`, including null, are merged into one row with the minimum `lang`.
    Increasing `n_splits` uses less disk but takes longer, and does not change the result.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    docs_by_id = docs.groupBy(null_safe_join_key(F.col("doc_id").cast("long")))
    languages = docs_by_id.agg(F.min("lang").alias("lang"))
    perplexity = F.when(F.col("n_tokens") > 1, F.pow(2.0, "loss")).alias("perplexity")
    scored = materialize(
        ngrams.compute_cross_entropies(docs, model, n_splits=n_splits)
        .select("*", null_safe_join_key("doc_id"))
        .join(languages, "key")
        .select("doc_id", "lang", "n_tokens", perplexity, null_safe_join_key("lang"))
    ).rows
    thresholds = exact_quantiles(
        scored.where("perplexity IS NOT NULL"),
        ["key"],
        "perplexity",
        {"threshold": keep_share},
    )
    keep = F.expr("(perplexity <= threshold) IS TRUE")
    return lookup_join(scored, thresholds, ["key"]).drop("key").withColumn("keep", keep)


def _select_examples(trusted_docs: DataFrame, max_examples: int | None) -> DataFrame:
    texts = select_id_and_text(trusted_docs).select(
        "text", F.xxhash64("text").alias("digest")
    )
    if max_examples is not None:
        sampled_digests = (
            texts.select("digest").distinct().orderBy("digest").limit(max_examples)
        )
        texts = lookup_join(texts, sampled_digests, ["digest"], "left_semi")
    return texts.select("text").distinct()


def _count_ngrams(
    batches: Batches, vocabulary: Broadcast[Vocabulary], order: int, n_shards: int
) -> Batches:
    """Count n-grams as entries of three word ids and a count, sharded by the first two words."""

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        table = np.pad(
            vocabulary.value.grams(batch["text"], order)[1], ((0, 4 - order), (0, 0))
        )
        table[3] = 1
        return table

    def partition_by_context(table: np.ndarray) -> pa.RecordBatch:
        return blocks.deal(table, n_shards, ngrams.encode_gram_keys(table[:order][-2:]))

    # Use `map`: a loop variable would keep the previous table in memory while the next is built.
    tables = blocks.coalesce_tables(map(extract_ngrams, rebatch_by_text_size(batches)))
    return map(partition_by_context, map(partial(ngrams.summed, order=3), tables))


def _bucket_counts(counts: np.ndarray) -> np.ndarray:
    return np.stack([counts == 1, counts == 2, counts >= 3])


def _with_contexts(table: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Add context statistics and return `_COUNT_COLUMNS` entries, sharded by the last two words."""
    counts = np.pad(table, ((0, 3), (0, 0)))
    if table[2].any():
        keys = ngrams.encode_gram_keys(table[1:3])
        contexts = blocks.summed(
            np.vstack([table[1:], _bucket_counts(table[3])]), keys, 2
        )
        counts[4:] = contexts[3:].take(
            np.searchsorted(ngrams.encode_gram_keys(contexts[:2]), keys), axis=1
        )
        # Bigrams that end a text never appear as a context, so add them separately.
        end_bigrams = counts[:, counts[0] == END]
        end_bigrams[2] = end_bigrams[4:] = 0
        counts = np.hstack([counts, np.insert(contexts, 2, 0, axis=0), end_bigrams])
    return blocks.deal(counts, n_shards, ngrams.encode_gram_keys(counts[:2]))


def _sum_by_last_word(counts: np.ndarray) -> np.ndarray:
    """Sum counts per n-gram, sorting each bigram next to its trigrams so the ids compress well."""
    return blocks.summed(counts, ngrams.encode_gram_keys(counts[2::-1]), 3)


def _adjusted_bigram_counts(counts: np.ndarray, order: int) -> np.ndarray:
    """Return the count of each entry's last bigram, as a continuation count below the top order."""
    if order < 3:
        return counts[3]
    keys = ngrams.encode_gram_keys(counts[:2])
    starts = blocks.find_run_starts(keys)
    # Entries with the same bigram are contiguous, except for those containing a rare word.
    bigram_ids = pd.factorize(keys[starts])[0]
    lengths = np.diff(starts, append=len(keys))
    return (np.bincount(bigram_ids, lengths).astype(np.int64)[bigram_ids] - 1).repeat(
        lengths
    )


def _compute_marginals(counts: np.ndarray, order: int, n_words: int) -> pa.RecordBatch:
    """Return `_SUM_COLUMNS` entries: each word's count and the totals of the bigrams it starts."""
    is_bigram = counts[2] == 0
    (words, contexts), adjusted_counts = (
        counts[:2, is_bigram],
        _adjusted_bigram_counts(counts, order)[is_bigram],
    )
    word_counts = np.stack(
        [words, adjusted_counts if order == 1 else adjusted_counts > 0]
    )
    context_counts = np.vstack(
        [contexts, adjusted_counts, _bucket_counts(adjusted_counts)]
    ).compress(contexts != 0, axis=1)
    return margins.partition_by_word(word_counts, context_counts, n_words)


def _compute_totals(counts: DataFrame, order: int) -> list[Sequence[int]]:
    """Aggregate statistics across all shards.

    Return the entry and occurrence totals, the bigram and trigram count-of-counts histograms for
    counts 1 to 4, and the statistics of the start-of-text context.
    """

    def summarize_shard(table: np.ndarray) -> np.ndarray:
        is_bigram = table[2] == 0
        counts_by_order = (
            _adjusted_bigram_counts(table, order)[is_bigram],
            table[3, ~is_bigram],
        )
        histograms = [
            np.count_nonzero(values == count)
            for values in counts_by_order
            for count in range(1, 5)
        ]
        start_context = table[3:, table[0] == BEGIN].sum(axis=1)
        return np.array([table.shape[1], table[3].sum(), *histograms, *start_context])[
            :, None
        ]

    columns = [f"total_{i}" for i in range(14)]
    totals = (
        blocks.to_rows(counts, summarize_shard, columns)
        .groupBy()
        .sum()
        .fillna(0)
        .first()
    )
    return [totals[:2], totals[2:6], totals[6:10], totals[10:]]


def _estimate_discounts(n: Sequence[int]) -> Sequence[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from `n`, the counts of counts 1 to 4."""
    if not all(n):
        return _FALLBACK_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    estimates = [
        count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _KneserNey(margins.Smoothing):
    """Interpolated modified Kneser-Ney smoothing, with one row of `discounts` per context length.

    A context's statistics are its total count and its number of n-grams per `_bucket_counts` bin.
    """

    order: int
    discounts: np.ndarray
    empty_context: np.ndarray
    n_outcomes: int

    fields = (*_COUNT_COLUMNS, "pair_count")
    n_words = 3

    def entries(self, counts: np.ndarray) -> np.ndarray:
        grams = np.vstack([counts, _adjusted_bigram_counts(counts, self.order)])
        return grams if self.order > 1 else grams[:, :0]

    def weigh_words(self, marginals: np.ndarray) -> np.ndarray:
        _, gain = self._estimate(
            0, marginals[0], self.empty_context, 1 / self.n_outcomes
        )
        unseen_weight = self.backoff(0, self.empty_context) - ngrams.quantize_bits(
            np.log2(self.n_outcomes)
        )
        return (unseen_weight + gain + self.backoff(1, marginals[1:]))[None]

    def weigh_grams(
        self,
        grams: np.ndarray,
        word_marginals: np.ndarray,
        context_marginals: np.ndarray,
    ) -> np.ndarray:
        prob, _ = self._estimate(
            0, word_marginals[0], self.empty_context, 1 / self.n_outcomes
        )
        prob, bigram_gain = self._estimate(1, grams[7], context_marginals[1:], prob)
        _, trigram_gain = self._estimate(2, grams[3], grams[3:7], prob)
        return np.where(
            grams[2] == 0, bigram_gain + self.backoff(2, grams[3:7]), trigram_gain
        )[None]

    def backoff(self, context_len: int, context_stats: np.ndarray) -> np.ndarray:
        """Return the quantized log2 backoff weights for contexts of `context_len` words."""
        total, backoff_mass = self._masses(context_len, context_stats)
        return ngrams.quantize_bits(np.log2(backoff_mass / total))

    def _estimate(
        self,
        context_len: int,
        counts: np.ndarray,
        context_stats: np.ndarray,
        lower_order_prob: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram probabilities and log gains over backoff. Gains need no context totals."""
        total, backoff_mass = self._masses(context_len, context_stats)
        lower_order_mass = backoff_mass * lower_order_prob
        mass = (
            counts
            - np.r_[0, self.discounts[context_len]][np.minimum(counts, 3)]
            + lower_order_mass
        )
        return mass / total, ngrams.quantize_bits(np.log2(mass / lower_order_mass))

    def _masses(
        self, context_len: int, context_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's total count and backoff mass. Unseen contexts back off entirely."""
        backoff_mass = sum(
            discount * n
            for discount, n in zip(self.discounts[context_len], context_stats[1:])
        )
        return np.where(backoff_mass > 0, context_stats[0], 1), np.where(
            backoff_mass > 0, backoff_mass, 1
        )
