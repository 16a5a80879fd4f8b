"""Rule-based URL filtering, with a fallback classifier for URLs that match no rule.

One character n-gram model is trained on accepted URLs and another on rejected URLs. Their
per-character log-likelihood ratio is calibrated to a probability on held-out examples (Platt 1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import get_shuffle_partitions, union_all
from daybook.llm.documents import to_valid_utf8
from daybook.llm.markov import MAX_CONTEXT, MarkovModel, count_grams
from daybook.llm.recurrent import sigmoid
from daybook.llm.workers import Batches, map_text_batches, make_text_udf
from daybook.operators.joins import lookup_join
from daybook.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOLDOUT_MODULUS = 5
# Bytes of URLs per chunk. A task holds a chunk's n-grams and both models' entries for them.
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule needs a host, and the verdict {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Models of accepted and rejected URLs, with a linear calibration from log ratio to log-odds.

    `models` is broadcast to every task. Any entries beyond the broadcast limit are stored in the
    `rare` table (rejected, gram, count, escape, total).
    """

    models: Broadcast[tuple[MarkovModel, MarkovModel]]
    slope: float = 0.0
    intercept: float = -np.inf
    rare: DataFrame | None = None

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add `log_ratio`, the per-character log-likelihood ratio of `url` (rejected vs. accepted).

        It is 0 for a null or empty URL.
        """
        if self.rare is None:
            ratio_udf = make_text_udf(
                df.sparkSession,
                partial(_log_ratios_via_broadcast, self.models),
                "double",
            )
            return df.withColumn("log_ratio", ratio_udf(_normalized_url()))
        normalized = df.withColumn("spelling", _normalized_url())
        ratios = _log_ratios_via_join(
            normalized.select("spelling"), self.models, self.rare
        )
        return lookup_join(normalized, ratios, ["spelling"]).select(
            *df.columns, "log_ratio"
        )

    def block_probability(self, log_ratio: Column) -> Column:
        return (1 + F.tanh((self.slope * log_ratio + self.intercept) / 2)) / 2


def train(
    examples: DataFrame,
    max_context: int = 6,
    min_count: int = 2,
    max_grams: int = 2**20,
) -> UrlModel:
    """Fit and calibrate the models on all `examples` (url, rejected), ignoring null labels.

    Contexts are at most `max_context` bytes. Each model keeps the n-grams that occur at least
    `min_count` times. Up to `max_grams` of the most frequent are broadcast and the rest are joined;
    this split doesn't affect results. A hash-based 20% of the URLs is held out for calibration.
    If either class is missing, the model blocks nothing.
    """
    if not 0 <= max_context <= MAX_CONTEXT:
        raise ValueError(f"max_context must be from 0 to {MAX_CONTEXT}")
    spark = examples.sparkSession
    labeled = examples.select("url", F.col("rejected").cast("boolean")).dropna(
        subset="rejected"
    )
    is_holdout = F.pmod(F.xxhash64(_normalized_url()), _HOLDOUT_MODULUS) == 0
    texts = labeled.filter(~is_holdout).select(
        _normalized_url().alias("text"), "rejected"
    )
    count_batch = partial(_count_url_grams, max_context=max_context)
    counts = materialize(
        map_text_batches(texts, count_batch, "rejected boolean, gram long, count long")
        .groupBy("rejected", "gram")
        .agg(F.sum("count").alias("count")),
        n_rejected=F.count_if("rejected"),
    )
    filtered_counts = counts.rows.filter(F.col("count") >= min_count)
    common, rare = zip(
        *(
            _split_model(filtered_counts, label, max_context, max_grams)
            for label in (False, True)
        )
    )
    counts.discard()
    rare = [table for table in rare if table is not None]
    model = UrlModel(
        spark.sparkContext.broadcast(common), rare=union_all(rare) if rare else None
    )
    if not 0 < counts.metrics["n_rejected"] < counts.n_rows:
        return model
    # Log ratios are within a few hundred of zero, so rounding them bounds the histogram size.
    ratio = F.round("log_ratio", 3).alias("ratio")
    scored = model.with_log_ratio(labeled.filter(is_holdout)).select(ratio, "rejected")
    histogram = scored.groupBy("ratio", "rejected").count().collect()
    slope, intercept = _fit_calibration(
        np.array(sorted(histogram), float).reshape(-1, 3)
    )
    return replace(model, slope=slope, intercept=intercept)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict); the last two are null if no rule matches.

    The host follows the first `://`, with ASCII letters lowercased. The path follows the host, up
    to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule
    takes precedence, and block rules win ties.
    """
    host, path = (
        F.regexp_extract(to_valid_utf8("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", _lower(host).alias("host"), path.alias("path")
    )

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        decision = F.array(F.lit(rule.name), F.lit(rule.verdict))
        return F.when(host_matches & F.col("path").startswith(rule.path), decision)

    by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    best_match = F.coalesce(
        *map(match_rule, by_priority), F.lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, log_ratio, block_probability) for every page.

    Rules are applied as in `apply_rules`. An unmatched page is blocked if its probability exceeds
    `threshold`. If `model` is omitted, one is trained on the pages that match a rule.
    A null or empty URL has a log ratio of 0. Duplicate rows are preserved, and ids may be null.
    """
    labeled = apply_rules(pages, rules)
    model = model or train(
        labeled.select("url", (F.col("verdict") == BLOCK).alias("rejected"))
    )
    probability = model.block_probability(F.col("log_ratio"))
    predicted = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return (
        model.with_log_ratio(labeled)
        .withColumns(
            {
                "verdict": F.coalesce("verdict", predicted),
                "block_probability": probability,
            }
        )
        .drop("url")
    )


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _normalized_url() -> Column:
    """Return the model input: the lowercased URL without its scheme."""
    return F.regexp_replace(_lower(to_valid_utf8("url")), "^[a-z][a-z0-9+.-]*://", "")


def _count_url_grams(batch: pa.RecordBatch, max_context: int) -> Batches:
    for rejected in batch["rejected"].unique():
        urls = batch["text"].filter(pc.equal(batch["rejected"], rejected))
        ngrams, counts = count_grams(urls, max_context)
        labels = pa.repeat(rejected, len(ngrams))
        yield pa.record_batch({"rejected": labels, "gram": ngrams, "count": counts})


def _split_model(
    counts: DataFrame, rejected: bool, max_context: int, max_grams: int
) -> tuple[MarkovModel, DataFrame | None]:
    """Split one class's n-grams into an in-memory model and an overflow table.

    The model holds up to `max_grams` of the most frequent n-grams. The table is None if all fit.
    """
    counts = counts.filter(F.col("rejected") == rejected)

    def collect_model(df: DataFrame) -> MarkovModel:
        table = df.toArrow()
        return MarkovModel.of(
            table["gram"].to_numpy(), table["count"].to_numpy(), max_context
        )

    # Safe to collect: n total occurrences yield fewer than sqrt(2n) distinct counts.
    capacity = max_grams
    for count, n_grams in sorted(
        counts.groupBy("count").count().collect(), reverse=True
    ):
        capacity -= n_grams
        if capacity < 0:
            entries = materialize(_with_context_stats(counts)).rows
            is_rare = F.col("count") <= count
            # The empty context's statistics depend only on the unigrams (single bytes).
            unigram_model = collect_model(counts.filter(F.col("gram").between(0, 255)))
            common = unigram_model.part(
                np.zeros(0, np.int64), entries.filter(~is_rare).toArrow()
            )
            return common, entries.filter(is_rare)
    return collect_model(counts), None


def _with_context_stats(counts: DataFrame) -> DataFrame:
    """Add each n-gram's `escape` and `total` as a context, as `MarkovModel.of` does in memory."""
    contexts = counts.groupBy(F.shiftrightunsigned("gram", 8).alias("gram")).agg(
        F.sum("count").alias("followed"), F.count("*").alias("followers")
    )
    total = F.col("count") + F.coalesce("followers", F.lit(1))
    return (
        counts.join(contexts, "gram", "left")
        .withColumns({"escape": total - F.zeroifnull("followed"), "total": total})
        .drop("followed", "followers")
    )


def _log_ratios_via_join(
    urls_df: DataFrame,
    models: Broadcast[tuple[MarkovModel, MarkovModel]],
    rare: DataFrame,
) -> DataFrame:
    """Return (spelling, log_ratio) for each distinct normalized URL.

    N-gram lookups are deduplicated within each chunk of URLs to avoid hot keys in the join.
    """

    def extract_ngrams(chunk: pa.Table) -> np.ndarray:
        return count_grams(
            chunk["spelling"].combine_chunks(), models.value[0].max_context
        )[0]

    def find_missing_ngrams(chunk: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(chunk)
        ngrams = ngrams[
            np.any([model.grams.get_indexer(ngrams) < 0 for model in models.value], 0)
        ]
        return pa.table(
            {"chunk": pa.repeat(chunk["chunk"][0], len(ngrams)), "gram": ngrams}
        )

    def score_chunk(chunk: pa.Table, rare_entries: pa.Table) -> pa.Table:
        urls = chunk["spelling"].combine_chunks()
        ngrams = extract_ngrams(chunk)
        chunk_models = [
            model.part(
                ngrams,
                rare_entries.filter(pc.equal(rare_entries["rejected"], rejected)),
            )
            for rejected, model in zip((False, True), models.value)
        ]
        return pa.table(
            {"spelling": urls, "log_ratio": _log_ratios(chunk_models, urls)}
        )

    distinct = materialize(urls_df.distinct())
    n_chunks = max(
        get_shuffle_partitions(urls_df.sparkSession), distinct.n_bytes // _CHUNK_BYTES
    )
    with_chunk_id = distinct.rows.withColumn(
        "chunk", F.pmod(F.xxhash64("spelling"), n_chunks)
    )
    chunks = with_chunk_id.groupBy("chunk")
    matches = (
        chunks.applyInArrow(find_missing_ngrams, "chunk long, gram long")
        .join(rare, "gram")
        .groupBy("chunk")
    )
    return chunks.cogroup(matches).applyInArrow(
        score_chunk, "spelling string, log_ratio double"
    )


def _log_ratios_via_broadcast(
    models: Broadcast[tuple[MarkovModel, MarkovModel]], urls: pa.Array
) -> np.ndarray:
    return _log_ratios(models.value, urls)


def _log_ratios(models: Sequence[MarkovModel], urls: pa.Array) -> np.ndarray:
    accepted, rejected = (model.mean_log_likelihoods(urls) for model in models)
    return np.where(pc.binary_length(urls).to_numpy() > 0, rejected - accepted, 0.0)


def _fit_calibration(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (ratio, rejected, count) rows and return (slope, intercept).

    Uses Newton's method. A weak prior centered on the identity calibration keeps the coefficients
    finite when the examples are few or separable.
    """
    ratios, rejected, counts = histogram.T
    features = np.stack([ratios, np.ones_like(ratios)])
    prior = np.array([1.0, 0.0])
    precision = np.diag([0.01, 1.0])

    def loss(coef: np.ndarray) -> float:
        log_loss = counts @ np.logaddexp(0, (1 - 2 * rejected) * (coef @ features))
        return log_loss + (coef - prior) @ precision @ (coef - prior) / 2

    coef = prior
    for _ in range(100):
        probs = sigmoid(coef @ features)
        gradient = features @ (counts * (probs - rejected)) + precision @ (coef - prior)
        hessian = (features * counts * probs * (1 - probs)) @ features.T + precision
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        coef = min((coef - step / 4**n for n in range(8)), key=loss)
    return float(coef[0]), float(coef[1])
