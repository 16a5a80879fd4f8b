"""Text classifier that runs a recurrent network over overlapping windows of each text.

Each word has two representations: the word itself, and the mean of its character n-grams, which
generalizes to inflections and misspellings. Both combine a learned embedding with count-based
evidence from the training set (as in Wang and Manning 2012), which helps when labels are scarce.

A text's score is the maximum over its windows. Labels are per text, so training backpropagates
through the top-scoring window only.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm import recurrent
from daybook.llm.arrays import (
    lengths_to_offsets,
    enumerate_runs,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)
from daybook.llm.words import TokenizedTexts, spaced_words

_GRAM_BYTES = (3, 4, 5)
_BUCKET_BITS = 22
_WORDS_AT_ONCE, _WINDOWS_AT_ONCE = 8192, 384
_N_EVIDENCE_FEATURES = 2
# Pseudo-count, in texts, that smooths feature counts towards the overall positive rate.
_PRIOR_COUNT = 2.0


@dataclass(frozen=True)
class ClassifierConfig:
    """Network and training hyperparameters. `window` and `stride` are measured in words."""

    window: int = 64
    stride: int = 48
    embedding_size: int = 6
    hidden_size: int = 16
    steps: int = 200
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    # Assumed probability of a positive label unrelated to the text. Training discounts such labels.
    label_noise: float = 0.2
    # Leave-one-out counts leak the text's label. Noise keeps the network from exploiting that.
    evidence_noise: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive, and leave no gap between windows"
            )


@dataclass(frozen=True)
class _WordFeatures:
    """Feature IDs for a set of words: one per word, and a column of n-gram IDs per position."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def in_parts(vocabulary: pa.Array) -> Iterator[_WordFeatures]:
        """Yield hashed features in chunks of words to limit memory usage."""
        for start in range(0, max(len(vocabulary), 1), _WORDS_AT_ONCE):
            yield _WordFeatures.hashed(vocabulary[start : start + _WORDS_AT_ONCE])

    @staticmethod
    def joined(chunks: list[_WordFeatures]) -> _WordFeatures:
        words, grams, counts = zip(
            *((chunk.words, chunk.grams, np.diff(chunk.bounds)) for chunk in chunks)
        )
        return _WordFeatures(
            np.hstack(words), np.hstack(grams), lengths_to_offsets(np.hstack(counts))
        )

    @staticmethod
    def hashed(vocabulary: pa.Array) -> _WordFeatures:
        trimmed = pc.ascii_trim(vocabulary.cast(pa.string()), string.punctuation)
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise("<", trimmed, ">", "")
        )
        counts = np.maximum(np.diff(offsets) - min(_GRAM_BYTES) + 1, 1)
        word_idx, positions = enumerate_runs(counts)
        starts = offsets[word_idx] + positions
        packed_bytes = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,))[
            starts
        ]
        widths = np.minimum.outer(_GRAM_BYTES, offsets[word_idx + 1] - starts)
        grams = splitmix64(packed_bytes & ((1 << 8 * widths) - 1))
        words = np.add.reduceat(splitmix64(grams[-1]), lengths_to_offsets(counts)[:-1])
        words, grams = (
            hashes.astype(np.int32) & (2**_BUCKET_BITS - 1) for hashes in (words, grams)
        )
        return _WordFeatures(words, grams, lengths_to_offsets(counts))

    def renumbered(self, id_map: np.ndarray) -> _WordFeatures:
        return _WordFeatures(id_map[self.words], id_map[self.grams], self.bounds)

    def of(self, indices: np.ndarray) -> _WordFeatures:
        starts = self.bounds[indices]
        stops = self.bounds[indices + 1]
        grams = self.grams.take(concat_ranges(starts, stops), axis=1)
        return _WordFeatures(
            self.words[indices], grams, lengths_to_offsets(stops - starts)
        )


@dataclass(frozen=True)
class WindowClassifier:
    """Sliding-window binary text classifier.

    `rows` maps a feature's hash bucket to its row in `evidence` and `embeddings`. Row 0 is reserved
    for unseen features.
    """

    settings: ClassifierConfig
    rows: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    weights: recurrent.Weights

    @staticmethod
    def fit(
        texts: pa.Array, labels: np.ndarray, settings: ClassifierConfig
    ) -> WindowClassifier:
        """Train on texts labeled 0 or 1, weighting both classes equally."""
        tokens = spaced_words(texts)
        chunks, seen = list(_WordFeatures.in_parts(tokens.spellings)), np.zeros(
            2**_BUCKET_BITS, bool
        )
        for chunk in chunks:
            seen[chunk.words] = seen[chunk.grams] = True
        bucket_to_row = np.cumsum(seen, dtype=np.int32) * seen
        chunks = [chunk.renumbered(bucket_to_row) for chunk in chunks]
        features = _WordFeatures.joined(chunks)
        counts = np.zeros((2, seen.sum() + 1), np.float32)
        for label, (start, stop) in zip(labels, pairwise(tokens.bounds)):
            text_features = features.of(np.unique(tokens.codes[start:stop]))
            counts[label, np.r_[text_features.words, text_features.grams.ravel()]] += 1

        rng = np.random.default_rng(settings.seed)
        n_inputs = 2 * (settings.embedding_size + _N_EVIDENCE_FEATURES) + 1
        model = WindowClassifier(
            settings,
            bucket_to_row,
            _compute_feature_evidence(counts),
            np.zeros((counts.shape[1], settings.embedding_size), np.float32),
            recurrent.init_weights(n_inputs, settings.hidden_size, rng),
        )
        # Train on leave-one-out counts to match inference, where the counts exclude the scored text.
        loo_tables = (
            _compute_feature_evidence(counts, left_out=label) for label in (0, 1)
        )
        loo_evidence = [
            np.vstack([_compute_word_evidence(chunk, table) for chunk in chunks])
            for table in loo_tables
        ]
        model._train(tokens, labels, features, np.stack(loo_evidence), rng)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 if it has no words."""
        tokens = spaced_words(texts)
        chunks = (
            chunk.renumbered(self.rows)
            for chunk in _WordFeatures.in_parts(tokens.spellings)
        )
        inputs = (
            (self._embed(chunk), _compute_word_evidence(chunk, self.evidence))
            for chunk in chunks
        )
        vectors = _build_input_vectors(*map(np.vstack, zip(*inputs)))
        text_idx, windows = self._windows(tokens.codes, tokens.bounds)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_idx, self._logits(vectors, windows))
        return recurrent.sigmoid(max_logits)

    def _windows(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and column of word codes, padding short texts with -1."""
        size = self.settings.window
        stride = self.settings.stride
        max_starts = np.maximum(np.diff(offsets) - size, 0)
        text_idx, window_idx = enumerate_runs(
            (np.diff(offsets) > 0) * (1 - -max_starts // stride)
        )
        starts = offsets[text_idx] + np.minimum(
            window_idx * stride, max_starts[text_idx]
        )
        positions = starts + np.arange(size)[:, None]
        return (
            text_idx,
            np.r_[codes, -1][
                np.where(positions < offsets[text_idx + 1], positions, -1)
            ],
        )

    def _embed(self, features: _WordFeatures) -> np.ndarray:
        by_position = self.embeddings.take(features.grams, axis=0).mean(axis=0)
        ngram_embeddings = np.add.reduceat(by_position, features.bounds[:-1])
        ngram_embeddings /= np.diff(features.bounds)[:, None]
        return np.hstack([self.embeddings[features.words], ngram_embeddings])

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        result = np.empty(windows.shape[1])
        for start in range(0, len(result), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            inputs = vectors.take(windows[:, batch], axis=0)
            result[batch] = recurrent.logits(
                self.weights, inputs, windows[:, batch] >= 0
            )
        return result

    def _train(
        self,
        tokens: TokenizedTexts,
        labels: np.ndarray,
        features: _WordFeatures,
        evidence: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        settings = self.settings
        optimizer = recurrent.Adam(self.weights)
        class_indices = [
            np.flatnonzero((labels == label) & (tokens.lengths > 0)) for label in (0, 1)
        ]
        if not all(map(len, class_indices)):
            self.weights["bias"][:] = -np.inf
            return
        for step in range(settings.steps):
            batch = np.hstack(
                [
                    rng.choice(indices, settings.texts_per_step // 2)
                    for indices in class_indices
                ]
            )
            starts = tokens.bounds[batch]
            stops = tokens.bounds[batch + 1]
            word_label_keys = 2 * tokens.codes[concat_ranges(starts, stops)] + labels[
                batch
            ].repeat(stops - starts)
            unique_keys, codes = np.unique(word_label_keys, return_inverse=True)
            batch_features = features.of(unique_keys // 2)
            batch_evidence = evidence[unique_keys % 2, unique_keys // 2]
            batch_evidence += settings.evidence_noise * rng.standard_normal(
                batch_evidence.shape, np.float32
            )
            vectors = _build_input_vectors(self._embed(batch_features), batch_evidence)

            text_idx, windows = self._windows(codes, lengths_to_offsets(stops - starts))
            sort_order = np.lexsort((self._logits(vectors, windows), text_idx))
            top_windows = windows[:, sort_order[np.cumsum(np.bincount(text_idx)) - 1]]
            logits, backward = recurrent.logits_and_backward(
                self.weights, vectors[top_windows], top_windows >= 0
            )
            probs = recurrent.sigmoid(logits)
            label_confidence = probs / (
                probs + settings.label_noise * (1 - probs) + 1e-12
            )
            d_logits = (probs - labels[batch] * label_confidence) / len(batch)
            gradients, d_inputs = backward(d_logits.astype(np.float32))
            lr_scale = 1 - step / settings.steps
            optimizer.step(gradients, lr_scale * settings.learning_rate)
            updates = -lr_scale * settings.embedding_rate * d_inputs[top_windows >= 0]
            self._move_embeddings(
                batch_features.of(top_windows[top_windows >= 0]), updates
            )

    def _move_embeddings(self, features: _WordFeatures, updates: np.ndarray) -> None:
        size = self.settings.embedding_size
        counts = np.diff(features.bounds)
        np.add.at(self.embeddings, features.words, updates[:, :size])
        ngram_updates = updates[:, size : 2 * size] / (
            len(_GRAM_BYTES) * counts[:, None]
        )
        np.add.at(
            self.embeddings,
            features.grams,
            ngram_updates.astype(np.float32).repeat(counts, axis=0),
        )


def _compute_feature_evidence(
    counts: np.ndarray, left_out: int | None = None
) -> np.ndarray:
    """Score each feature's association with label 1 by log-odds ratio and significance."""
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    negative, positive = (
        np.maximum(counts[label] - (label == left_out), 0) for label in (0, 1)
    )
    smoothed_rate = (positive + _PRIOR_COUNT * base_rate) / (
        positive + negative + _PRIOR_COUNT
    )
    pos_log_ratio = np.log(smoothed_rate / base_rate)
    neg_log_ratio = np.log((1 - smoothed_rate) / (1 - base_rate))
    significance = np.log1p(
        np.maximum(positive * pos_log_ratio + negative * neg_log_ratio, 0)
    )
    return (
        np.stack([pos_log_ratio - neg_log_ratio, significance])
        * smoothed_rate
        * (smoothed_rate > base_rate)
    ).T.copy()


def _compute_word_evidence(features: _WordFeatures, evidence: np.ndarray) -> np.ndarray:
    """Return each word's own evidence and the maximum evidence over its n-grams."""
    by_position = evidence.take(features.grams, axis=0).max(axis=0)
    ngram_evidence = np.maximum.reduceat(by_position, features.bounds[:-1])
    return np.hstack([evidence[features.words], ngram_evidence])


def _build_input_vectors(embeddings: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Build each word's input vector, with a constant for the gate biases. The last row is padding."""
    vectors = np.hstack(
        [embeddings, evidence, np.ones((len(embeddings), 1), np.float32)]
    )
    return np.pad(vectors, ((0, 1), (0, 0)))
