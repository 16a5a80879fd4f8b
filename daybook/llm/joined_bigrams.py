"""Resolve `cross_entropy` bigrams that contain a word too rare to be broadcast.

A task can only tell that such a word might be in the vocabulary, so a join against the full
vocabulary confirms it. These are the rarest words, so few bigrams need the join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import enumerate_runs
from daybook.llm.ngrams import RARE_BIT, UNKNOWN, Vocabulary
from daybook.llm.workers import Batches, map_text_batches
from daybook.operators.joins import join_with_known_size
from daybook.scratch import (
    MaterializedTable,
    materialize_and_free_shuffles,
    materialize,
)


def find_rare_bigrams(
    texts: DataFrame, word_counts: MaterializedTable, vocabulary: Broadcast[Vocabulary]
) -> MaterializedTable:
    """Return (doc_id, model, word, context, mistaken) for each bigram in `texts` with a negative id.

    An id with no match in `word_counts` (word, count) is a false positive: it is replaced with
    `UNKNOWN`, and its row is flagged as `mistaken`.
    """
    extract_fn = partial(_extract_rare_bigrams, vocabulary=vocabulary)
    candidates = materialize(
        map_text_batches(
            texts, extract_fn, "doc_id long, model int, word long, context long"
        )
    )
    rare_words = word_counts.rows.filter(F.col("count") < vocabulary.value.listed_from)
    n_bytes = word_counts.n_bytes * vocabulary.value.n_rare // word_counts.n_rows
    bigrams = candidates.rows.withColumn("mistaken", F.lit(False))
    for column_name in ("word", "context"):
        known_ids = rare_words.select(
            F.col("word").bitwiseOR(RARE_BIT), F.lit(True)
        ).toDF(column_name, "known")
        is_unknown = (F.col(column_name) < 0) & F.isnull("known")
        resolved_columns = {
            column_name: F.when(is_unknown, UNKNOWN).otherwise(F.col(column_name)),
            "mistaken": F.col("mistaken") | is_unknown,
        }
        bigrams = join_with_known_size(
            bigrams, known_ids, [column_name], "left", n_bytes
        )
        bigrams = bigrams.withColumns(resolved_columns).drop("known")
    validated = materialize_and_free_shuffles(bigrams)
    candidates.discard()
    return validated


def _extract_rare_bigrams(
    batch: pa.RecordBatch, vocabulary: Broadcast[Vocabulary]
) -> Batches:
    lengths, (words, contexts) = vocabulary.value.grams(batch["text"], 2)
    rare_idx = np.flatnonzero((words | contexts) < 0)
    row_idx, _ = enumerate_runs(lengths)
    keys = {name: batch[name].take(row_idx[rare_idx]) for name in ("doc_id", "model")}
    yield pa.record_batch(
        {**keys, "word": words[rare_idx], "context": contexts[rare_idx]}
    )
