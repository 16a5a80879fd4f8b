"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daybook.llm.documents import (
    select_id_and_text,
    null_safe_join_key,
    to_valid_utf8,
    filter_by_ids,
    exclude_by_ids,
    wrap_with_join_key,
)
from daybook.llm.groups import with_groups
from daybook.llm.hamming_trie import BITS, find_spanning_edges
from daybook.llm.workers import make_text_udf
from daybook.operators.joins import lookup_join
from daybook.scratch import materialize

# Matches the seed of Spark's `xxhash64`, so that fingerprints can be verified in SQL.
_SEED = 42
_SHINGLES_PER_BATCH = 2**16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_task_size: int = 20_000,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs`.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A fingerprint bit is set if
    it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Fingerprints
    are returned as 16 hex digits and are connected if their Hamming distance is at most
    `max_distance`. `component_id` is the minimum `doc_id` in the connected component.
    `max_task_size` caps how many fingerprints a task compares pairwise and does not affect results.

    A text shorter than `shingle_words` forms a single shingle. Null or blank text has fingerprint
    zero, which is matched like any other. Duplicate rows are preserved. `component_id` is null only
    if the component has no non-null id.
    """
    return _group_by_fingerprint(
        docs, shingle_words, max_distance, max_task_size
    ).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_task_size: int = 20_000,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each of the `near_duplicate_groups`.

    If several rows share that id, including null, exactly one is kept. All columns are preserved.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance, max_task_size)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_flags = grouped.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("leads"), (F.count("*") > 1).alias("shared")
    )
    affected_ids = materialize(
        id_flags.filter("shared OR NOT leads"), contested=F.bool_or("leads")
    )
    unaffected_docs = exclude_by_ids(docs, affected_ids.rows)
    if not affected_ids.metrics["contested"]:
        return unaffected_docs

    # Use fingerprints to disambiguate rows that share an id. Only those rows are shuffled.
    canonical_keys = grouped.filter(is_canonical).groupBy(
        "group", null_safe_join_key("doc_id")
    )
    canonical_keys = canonical_keys.agg(F.min("fingerprint").alias("fingerprint")).drop(
        "group"
    )
    candidates = wrap_with_join_key(
        filter_by_ids(docs, affected_ids.rows.filter("leads")),
        F.col("doc_id").cast("long"),
    )
    fingerprint = _fingerprint(
        docs.sparkSession, to_valid_utf8("row.text"), shingle_words
    )
    deduplicated = (
        lookup_join(
            candidates.withColumn("fingerprint", fingerprint),
            canonical_keys,
            canonical_keys.columns,
            "left_semi",
        )
        .groupBy(*canonical_keys.columns)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_task_size: int
) -> DataFrame:
    fingerprint = _fingerprint(docs.sparkSession, F.col("text"), shingle_words)
    doc_fingerprints = materialize(
        select_id_and_text(docs).select("doc_id", fingerprint.alias("fingerprint"))
    ).rows
    # Deduplicate so each fingerprint enters the join once, however many documents share it.
    distinct = doc_fingerprints.select("fingerprint").distinct()
    return with_groups(
        doc_fingerprints, find_spanning_edges(distinct, max_distance, max_task_size)
    )


def _fingerprint(spark: SparkSession, text: Column, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        spark, partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )(text)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_pylist()
    bits = [_majority_bits(text.lower().split(), shingle_words) for text in encoded]
    return np.packbits(np.concatenate(bits)).view(np.int64)


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[start + n : start + n + _SHINGLES_PER_BATCH] for n in range(width)
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return 2 * bit_counts > n_shingles
