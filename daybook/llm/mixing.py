"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each source is repeated in full as many times as fit in its target. The remainder is filled with
documents whose hash is below a threshold. The threshold comes from a histogram of word counts per
hash bucket, in which only the boundary bucket is refined. A larger budget only raises thresholds,
so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import unpivot_values, union_all
from daybook.llm.documents import null_safe_join_key, wrap_with_join_key
from daybook.operators.joins import join_with_known_size, lookup_join
from daybook.operators.ordered import with_exclusive_prefix_sum
from daybook.scratch import MaterializedTable, materialize

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling through `pattern` in source name order, nulls last."""
    order = [F.col("source").asc_nulls_last()]
    ranked = with_exclusive_prefix_sum(
        docs.select("source").distinct(), order, F.lit(1), "rank"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """The number of full passes and the partial pass's hash threshold, per budget and source."""

    sizes: DataFrame
    thresholds: MaterializedTable
    budgets: tuple[float, ...]
    seed: int

    def ledger(self, budget: float = 1.0) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, copies) per planned document."""
        copies = _copy_count(F.col("hash"))
        return self._with_thresholds(self.sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            F.col("key.value").alias("source"),
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample `docs`, emitting each row its planned number of times with all its columns."""
        copies = _copy_count(_hash_doc_id(F.col("row.doc_id"), self.seed)).cast("int")
        joined = self._with_thresholds(wrap_with_join_key(docs, _source()), budget)
        return joined.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
            "row.*"
        )

    def _with_thresholds(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the plan has the budgets {self.budgets}, not {budget}")
        thresholds = self.thresholds.rows.filter(F.col("budget") == budget)
        return join_with_known_size(
            df, thresholds, ["key"], "inner", self.thresholds.n_bytes
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how to sample `docs` (doc_id, text, source) to match `weights` (source, weight).

    A budget is a multiple of the total word count of `docs`, allocated to sources by weight.
    Targets are capped at `max_passes` times the source size; the excess goes to the other sources.
    A source's sampled word count differs from its target by at most half the boundary document.

    Null is treated as a regular source. Sources with no positive weight or no words contribute
    nothing. If a source has several weights, the maximum is used. Null text counts as zero words.
    Within a source, rows with the same `doc_id`, including null, are kept or dropped together.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_passes < 1:
        raise ValueError(
            "budgets must be given and not negative, and max_passes at least 1"
        )
    sizes = materialize(
        docs.select(
            "doc_id",
            null_safe_join_key(_source()),
            word_count(F.col("text")).alias("size"),
            _hash_doc_id(F.col("doc_id"), seed).alias("hash"),
        )
    ).rows
    targets = _compute_targets(sizes, weights, budgets, max_passes)
    return MixPlan(
        sizes, materialize(_compute_thresholds(sizes, targets)), budgets, seed
    )


def _source() -> Column:
    return F.col("source").cast("string")


def _hash_doc_id(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(doc_id.cast("long"), F.lit(seed)), 64 - _HASH_BITS
    )


def _copy_count(doc_hash: Column) -> Column:
    return F.col("passes") + (doc_hash < F.col("threshold")).cast("long")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Return (key, source_size, budget, target) for each source and budget."""
    source_weights = weights.groupBy(null_safe_join_key(_source())).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        lookup_join(source_sizes, source_weights, ["key"]).withColumn("weight", weight),
        words=F.sum("source_size"),
    )
    cap = F.col("source_size") * max_passes

    def compute_target(budget: float) -> Column:
        rate = _solve_words_per_weight(
            sources.rows, cap, budget * (sources.metrics["words"] or 0)
        )
        return F.least(F.col("weight") * rate, cap)

    budget_targets = unpivot_values(
        "budget", {budget: {"target": compute_target(budget)} for budget in budgets}
    )
    return sources.rows.select("key", "source_size", budget_targets)


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, target_words: float
) -> float:
    """Increase the words per unit weight until uncapped sources absorb the capped ones' excess."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate > cap
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (target_words - capped_words) / uncapped_weight <= rate
        ):
            return rate
        rate = (target_words - capped_words) / uncapped_weight


def _compute_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `passes` and `threshold` to the targets by iteratively refining the boundary bucket."""
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    plan_columns = [*targets.columns, "passes"]
    search_state = materialize(
        targets.select(
            "*",
            passes.alias("passes"),
            (F.col("target") - passes * F.col("source_size")).alias("lacking"),
            F.lit(0).cast("long").alias("prefix"),
        )
    )
    resolved = [
        search_state.rows.filter("lacking <= 0").select(
            *plan_columns, F.col("prefix").alias("threshold")
        )
    ]
    unresolved = search_state.rows.filter("lacking > 0")
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed = sizes.withColumn(
            "prefix", F.shiftright("hash", shift + _BUCKET_BITS)
        )
        candidates = join_with_known_size(
            prefixed, unresolved, ["key", "prefix"], "inner", search_state.n_bytes
        )
        search_state = materialize(
            _find_boundary_buckets(candidates, plan_columns, shift),
            settled=F.count("threshold"),
        )
        resolved.append(
            search_state.rows.filter("threshold IS NOT NULL").select(
                *plan_columns, "threshold"
            )
        )
        unresolved = search_state.rows.filter("threshold IS NULL").drop("threshold")
        if search_state.metrics["settled"] == search_state.n_rows:
            break
    return union_all(resolved)


def _find_boundary_buckets(
    candidates: DataFrame, plan_columns: Sequence[str], shift: int
) -> DataFrame:
    """Find the bucket where the cumulative word count reaches the target, per source and budget.

    `threshold` is null unless that bucket contains a single distinct hash.
    """
    histogram = candidates.groupBy(
        *plan_columns, "lacking", F.shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    return (
        histogram.withColumn(
            "lacking", F.col("lacking") - (cumulative_words - F.col("words"))
        )
        .filter("lacking > 0 AND lacking <= words")
        .select(
            *plan_columns,
            "lacking",
            F.col("bucket").alias("prefix"),
            F.expr(
                "if(low = high, low + int(2 * lacking >= words), NULL) AS threshold"
            ),
        )
    )
