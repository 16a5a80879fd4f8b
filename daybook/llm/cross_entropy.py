"""Cross-entropy difference scoring of documents against a target corpus (Moore and Lewis 2010)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import blocks, joined_bigrams, margins, ngrams
from daybook.llm.documents import select_id_and_text, to_valid_utf8
from daybook.llm.ngrams import WORD_BITS, Models, Vocabulary
from daybook.llm.workers import Batches, map_batches, rebatch_by_text_size
from daybook.scratch import MaterializedTable, materialize_and_free_shuffles

_MODEL_NAMES = ("target_loss", "background_loss")
_SUM_COLUMNS = ("target", "background", "target_followers", "background_followers")
_BYTES_PER_TOKEN = 6


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    min_count: int = 2,
    max_words: int = ngrams.MAX_WORDS,
    discount: float = 1.0,
) -> DataFrame:
    """Return (doc_id, n_tokens, target_loss, background_loss, score); lower is more target-like.

    Trains one bigram model on all of `target` (text) and one on all of `docs`. Both use
    interpolated absolute discounting and share a vocabulary: target words with at least `min_count`
    occurrences, plus one out-of-vocabulary token. Losses are in bits per token, and `score` is
    their difference. The default discount of 1 excludes each occurrence from its own count
    (leave-one-out), so being in the training data doesn't inflate a document's likelihood.

    Up to `max_words` vocabulary words are broadcast. Rarer ones are joined, with the same results.

    End of text counts as a token, so a null or empty text has one token. Rows that share a
    `doc_id`, including null, produce one output row. Duplicate rows are counted each time. With an
    empty target, every word is out of vocabulary.
    """
    if not 0 < discount <= 1:
        raise ValueError("the discount must be above 0 and at most 1")
    if not 0 <= max_words <= ngrams.MAX_WORDS:
        raise ValueError(f"at most {ngrams.MAX_WORDS} words can be broadcast")
    target = target.select(to_valid_utf8().alias("text"))
    word_counts = ngrams.word_counts(target, min_count)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.of_counts(word_counts, max_words)
    )
    background = select_id_and_text(docs).withColumn("model", F.lit(1))
    texts = background.unionByName(
        target.withColumn("model", F.lit(0)), allowMissingColumns=True
    )
    rare = corrected = None
    if vocabulary.value.n_rare:
        rare = joined_bigrams.find_rare_bigrams(texts, word_counts, vocabulary)
        # A bigram with a false-positive id is in no shard, so look it up again by its corrected id.
        corrected = rare.rows.filter("mistaken AND model = 1").select(
            "doc_id", "word", "context"
        )
    word_counts.discard()
    models = _train_models(texts.drop("doc_id"), rare, vocabulary, discount)
    losses = ngrams.compute_cross_entropies(docs, models, corrected)
    if rare:
        rare.discard()
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _train_models(
    texts: DataFrame,
    rare: MaterializedTable | None,
    vocabulary: Broadcast[Vocabulary],
    discount: float,
) -> Models:
    local_vocabulary = vocabulary.value
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_shards = blocks.get_shard_count(n_bytes // _BYTES_PER_TOKEN)
    count_fn = partial(_count_bigrams, vocabulary=vocabulary, n_shards=n_shards)
    partial_counts = map_batches(texts, count_fn, blocks.SCHEMA)
    if rare:
        rare_counts = rare.rows.selectExpr(
            "word", "context", "1 - model AS target", "model"
        )
        partial_counts = partial_counts.union(
            blocks.from_rows(rare_counts, partial(_partition_counts, n_shards=n_shards))
        )
    counts = materialize_and_free_shuffles(
        blocks.sum_by_key(partial_counts, partial(ngrams.summed, order=2))
    )

    partial_marginals = blocks.transform(
        counts.rows, partial(_compute_marginals, n_words=local_vocabulary.n_outcomes)
    )
    marginals = materialize_and_free_shuffles(
        blocks.sum_to_rows(partial_marginals, ["word", *_SUM_COLUMNS]),
        **{name: F.zeroifnull(F.sum(name)) for name in _SUM_COLUMNS},
    )
    totals, n_grams = np.split(
        np.array([[marginals.metrics[name]] for name in _SUM_COLUMNS]), 2
    )
    smoothing = _AbsoluteDiscounting(discount, totals + local_vocabulary.n_outcomes)
    word_weights, shards = margins.compute_weights(
        counts.rows, marginals, smoothing, local_vocabulary, n_shards
    )
    counts.discard()
    marginals.discard()
    return Models(
        names=_MODEL_NAMES,
        order=2,
        vocabulary=vocabulary,
        word_weights=word_weights,
        shards=shards,
        n_shards=n_shards,
        n_grams=int(n_grams.sum()) + local_vocabulary.n_rare,
        total_count=int(totals.sum()),
    )


def _count_bigrams(
    batches: Batches, vocabulary: Broadcast[Vocabulary], n_shards: int
) -> Batches:
    """Count bigrams per model, skipping those that contain a rare word."""

    def iter_occurrences() -> Iterator[np.ndarray]:
        for batch in rebatch_by_text_size(batches):
            lengths, bigrams = vocabulary.value.grams(batch["text"], 2)
            keys = ngrams.encode_gram_keys(bigrams)
            models = np.repeat(batch["model"].to_numpy(), lengths)
            yield (keys << 1 | models)[None, keys >= 0]

    for table in blocks.coalesce_tables(iter_occurrences()):
        unique_keys, counts = np.unique(table, return_counts=True)
        (contexts, words), models = (
            np.divmod(unique_keys >> 1, 2**WORD_BITS),
            unique_keys & 1,
        )
        yield _partition_counts(
            np.stack([words, contexts, counts * (1 - models), counts * models]),
            n_shards,
        )


def _partition_counts(counts: np.ndarray, n_shards: int) -> pa.RecordBatch:
    return blocks.deal(counts, n_shards, ngrams.encode_gram_keys(counts[:2]))


def _compute_marginals(counts: np.ndarray, n_words: int) -> pa.RecordBatch:
    """Count each word's occurrences and distinct following words, per model."""
    followers = np.vstack([counts[1], counts[2:] > 0])
    return margins.partition_by_word(np.delete(counts, 1, axis=0), followers, n_words)


@dataclass(frozen=True)
class _AbsoluteDiscounting(margins.Smoothing):
    """Absolute discounting. `totals` holds each model's token count, plus one per outcome."""

    discount: float
    totals: np.ndarray

    fields = ("word", "context", "seen", "target", "background")
    n_words = 2

    def entries(self, counts: np.ndarray) -> np.ndarray:
        """Build the model entries, pruning bigrams that gain nothing over backoff."""
        counts = counts.compress((counts[2:] > self.discount).any(axis=0), axis=1)
        return np.insert(counts, 2, counts[2:].sum(axis=0), axis=0)

    def weigh_words(self, sums: np.ndarray) -> np.ndarray:
        occurrences, followers = np.split(sums, 2)
        discounted_mass = self.discount * followers
        backoff = np.where(
            occurrences > 0, discounted_mass / np.maximum(occurrences, 1), 1
        )
        return ngrams.quantize_bits(np.log2(self._unigram(sums) * backoff))

    def weigh_grams(
        self, grams: np.ndarray, words: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        backoff_mass = (
            self.discount * np.maximum(contexts[2:], 1) * self._unigram(words)
        )
        return ngrams.quantize_bits(
            np.log2(1 + np.maximum(grams[3:] - self.discount, 0) / backoff_mass)
        )

    def _unigram(self, sums: np.ndarray) -> np.ndarray:
        return (sums[:2] + 1.0) / self.totals
