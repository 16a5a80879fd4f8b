"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke 2008), using only DataFrame operations.

A spot signature is a stopword plus the chain of content words that follows it. Stopwords are
frequent in prose and rare in menus and banners, so the signatures capture a page's main content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.groups import with_groups
from daybook.operators.graphs import connected_components
from daybook.operators.joins import join_with_known_size, lookup_join
from daybook.scratch import MaterializedTable, materialize

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = tuple("""
    a an the am is are was were be been can could will would have has had do does did
    der die das den dem des ein eine einen ist sind war wird werden hat haben
    le la les un une est sont était ont
    el los las una es son fue está ha han
    """.split())
# The most common prepositions, conjunctions and pronouns in those languages. Chains skip these too.
STOPWORDS = tuple("""
    of to in on at by for from with as and or but not if it this that he she they we you i
    von zu mit auf für im und oder nicht sich sie er auch
    de du à au dans pour par sur avec et ou ne pas que qui il elle ce se en
    del al con por para y o no su lo
    """.split())

_BUCKET_KEY = ["signature", "partition"]
# Tolerance that keeps the pruning bounds conservative under floating-point error.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SpotConfig:
    """Settings for spot signature extraction.

    A chain takes every `distance`-th content word after its anchor, up to `chain_length` words.

    Texts with fewer than `min_signatures` signatures (e.g. short or in an unsupported language)
    also get fallback shingles, which use every word as an anchor, so that they don't all match each
    other. Fallback shingles are used only when comparing two such texts.
    """

    anchors: tuple[str, ...] = ANCHORS
    fillers: tuple[str, ...] = STOPWORDS
    distance: int = 1
    chain_length: int = 3
    min_signatures: int = 5


def signatures(text: Column, config: SpotConfig = SpotConfig()) -> Column:
    """Return the sorted, distinct 64-bit signature hashes of the full text.

    Words are lowercased runs of letters and digits. Chains are truncated at the end of the text.
    The result is empty if the text is null or has no words.
    """
    return signature_sets(text, config)["signatures"]


def signature_sets(text: Column, config: SpotConfig = SpotConfig()) -> Column:
    """Return a struct of the hashes with (`signatures`) and without (`bare`) fallback shingles.

    `bare` is null if the text needs no fallback.
    """

    def is_stopword(word: Column) -> Column:
        return word.isin(*config.anchors, *config.fillers)

    def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
        offsets = range(
            config.distance - 1, config.distance * config.chain_length, config.distance
        )
        return F.xxhash64(anchor, *(F.get(words, start + offset) for offset in offsets))

    def extract_spot_hashes(words: Column, content: Column) -> Column:
        positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(is_stopword(word), i))
        )

        # A word at index pos that is preceded by n stopwords is preceded by pos - n content words.
        def signature_at(pos: Column, n: Column) -> Column:
            word = F.get(words, pos)
            is_valid = word.isin(*config.anchors) & (
                pos - n + config.distance <= F.size(content)
            )
            return F.when(is_valid, hash_chain(word, content, pos - n))

        return F.array_distinct(F.array_compact(F.transform(positions, signature_at)))

    def build_sets(words: Column) -> Column:
        def add_fallback(spots: Column) -> Column:
            shingles = F.transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            too_few = F.size(spots) < config.min_signatures
            hashes = F.sort_array(
                F.when(too_few, F.array_union(spots, shingles)).otherwise(spots)
            )
            return F.struct(
                hashes.alias("signatures"), F.when(too_few, spots).alias("bare")
            )

        content = F.filter(words, lambda word: ~is_stopword(word))
        return _let(
            _let(content, lambda bound: extract_spot_hashes(words, bound)), add_fallback
        )

    lowercased = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    words = F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return _let(words, build_sets)


def fingerprint(signature_set: Column) -> Column:
    """Hash a signature set to a 16-digit hex string."""
    return F.format_string("%016x", F.xxhash64(signature_set))


def jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Returns 0 without comparing the sets if their sizes alone rule out reaching `threshold`.
    """
    sizes = F.size(left), F.size(right)
    ratio = _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    is_pruned = F.least(*sizes) + _EPSILON < threshold * F.greatest(*sizes)
    return F.when(sum(sizes) == 0, 1.0).when(is_pruned, 0.0).otherwise(ratio)


def signature_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two `signature_sets` structs.

    Fallback shingles are ignored if either side has enough spot signatures.
    """
    both_use_fallback = left["bare"].isNotNull() & right["bare"].isNotNull()

    def select_signatures(sets: Column) -> Column:
        return F.coalesce(F.when(~both_use_fallback, sets["bare"]), sets["signatures"])

    return jaccard(select_signatures(left), select_signatures(right), threshold)


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, config: SpotConfig = SpotConfig()
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, fingerprint, component_id) for every row.

    Two documents are linked whenever their `signature_similarity` is at least `threshold`.

    Signature sets are partitioned by size. Candidate pairs must be in the same or adjacent
    partitions and share a signature rare enough that the more frequent ones could still reach the
    threshold (prefix filtering). Each bucket is first compared against one central member. After
    that, only members of different groups are compared, which avoids an all-pairs comparison within
    a large group of near-duplicates.

    `component_id` is the minimum `doc_id` in the connected component. Null texts and texts without
    words form one group. Duplicate rows are preserved. `component_id` is null only if every id in
    the group is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    doc_sets = docs.select(
        "doc_id", F.inline(F.array(signature_sets(F.col("text"), config)))
    )
    doc_sets = materialize(
        doc_sets.withColumn("fingerprint", F.xxhash64("signatures"))
    ).rows
    distinct_sets = materialize(doc_sets.drop("doc_id").dropDuplicates(["fingerprint"]))
    postings = materialize(
        _build_postings(distinct_sets.rows, threshold, config.min_signatures)
    )
    indexed = postings.rows.select("fingerprint").distinct()
    candidate_sets = materialize(
        lookup_join(distinct_sets.rows, indexed, ["fingerprint"], "left_semi")
    )
    distinct_sets.discard()

    center_edges = materialize(
        _verify_pairs(
            _pair_with_bucket_centers(postings.rows, threshold),
            candidate_sets,
            threshold,
        )
    ).rows
    cross_group_pairs = _find_cross_group_pairs(
        postings.rows, connected_components(center_edges), threshold
    )
    edges = center_edges.union(
        _verify_pairs(cross_group_pairs, candidate_sets, threshold)
    )
    return with_groups(doc_sets.select("doc_id", "fingerprint"), edges).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _build_postings(
    sets: DataFrame, threshold: float, min_signatures: int
) -> DataFrame:
    """Build the inverted index (signature, partition, fingerprint, is_bare, size, rest, is_host).

    With a set's signatures ordered by ascending frequency, `rest` is the length of the suffix that
    starts at this signature. It bounds the overlap of two sets whose first shared signature is this
    one. Each set is indexed in its own size partition and the one below. To be the smaller set of
    a pair (the host), it needs a larger `rest`.

    A text with fallback shingles is also indexed without them (`is_bare`), so that it can match
    texts that have enough spot signatures.
    """
    spots_only = F.when(
        F.size("bare") + _EPSILON >= threshold * min_signatures, F.col("bare")
    )
    variants = sets.select(
        "fingerprint", F.posexplode(F.array("signatures", spots_only))
    )
    sized = variants.selectExpr(
        "fingerprint", "pos = 1 AS is_bare", "size(col) AS size", "col"
    )
    exploded = sized.select(
        "fingerprint", "is_bare", "size", F.explode("col").alias("signature")
    )
    shared_signatures = exploded.groupBy("signature").count().filter("count > 1")
    set_window = Window.partitionBy("fingerprint", "is_bare")
    frequency_window = set_window.orderBy(F.desc("count"), "signature")
    size_partition = F.floor(F.log(1 / threshold + _EPSILON, "size"))
    meets_host_bound = F.col("rest") + _EPSILON >= 2 * threshold / (
        1 + threshold
    ) * F.col("size")
    return (
        lookup_join(exploded, shared_signatures, ["signature"], "inner")
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(F.col("rest") + _EPSILON >= threshold * F.col("size"))
        .withColumn("partition", F.explode(F.array(size_partition, size_partition - 1)))
        .withColumn(
            "is_host", meets_host_bound & (F.col("partition") == size_partition)
        )
        .drop("count")
    )


def _member() -> Column:
    return F.struct("fingerprint", "size", "rest")


def _filter_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return (source, target) for posting/`host` pairs whose overlap could reach the threshold."""
    min_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("host.size"))
    endpoints = "fingerprint", "host.fingerprint"
    return (
        candidates.filter(F.least("rest", "host.rest") + _EPSILON >= min_overlap)
        .select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .filter("source != target")
    )


def _pair_with_bucket_centers(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair each posting with its bucket center: the host with the lowest share of rarer signatures.

    An `is_bare` set is never a center. It is the smaller set in its pairs, so the center it is
    paired with doesn't have to be a host.
    """
    centrality = F.struct(F.col("rest") / F.col("size"), "fingerprint")
    buckets = postings.filter("NOT is_bare").groupBy(*_BUCKET_KEY)
    centers = buckets.agg(
        F.max_by(_member(), F.when(F.col("is_host"), centrality)).alias("host"),
        F.max_by(_member(), centrality).alias("centre"),
    )
    candidates = lookup_join(postings, centers, _BUCKET_KEY, "inner")
    center = F.expr("if(is_bare, centre, host)")
    return _filter_candidate_pairs(candidates.withColumn("host", center), threshold)


def _find_cross_group_pairs(
    postings: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs that share a bucket but belong to different groups.

    At least one side of each pair is outside the bucket's largest group.
    """
    grouped = lookup_join(
        postings, components.toDF("fingerprint", "group"), ["fingerprint"]
    )
    grouped = grouped.withColumn("group", F.coalesce("group", "fingerprint"))
    multi_group_buckets = (
        grouped.groupBy(*_BUCKET_KEY, "group")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    members = materialize(
        lookup_join(grouped, multi_group_buckets, _BUCKET_KEY, "inner")
    ).rows
    not_in_largest = F.col("group") != F.col("largest")

    def join_across_groups(hosts: DataFrame, probes: DataFrame) -> DataFrame:
        host_df = hosts.filter("is_host").select(
            *_BUCKET_KEY, _member().alias("host"), F.col("group").alias("host_group")
        )
        return (
            probes.filter("NOT is_bare")
            .join(host_df, _BUCKET_KEY)
            .filter("group != host_group")
        )

    other_groups = members.filter(not_in_largest)
    largest_group = members.filter(~not_in_largest)
    candidates = join_across_groups(other_groups, members).union(
        join_across_groups(largest_group, other_groups)
    )
    return _filter_candidate_pairs(candidates, threshold)


def _verify_pairs(
    pairs: DataFrame, sets: MaterializedTable, threshold: float
) -> DataFrame:
    pairs = materialize(pairs.distinct()).rows
    for endpoint in ("source", "target"):
        endpoint_sets = sets.rows.select("fingerprint", F.struct("signatures", "bare"))
        endpoint_sets = endpoint_sets.toDF(endpoint, f"{endpoint}_sets")
        pairs = join_with_known_size(
            pairs, endpoint_sets, [endpoint], "inner", sets.n_bytes
        )
    is_match = (
        signature_similarity(F.col("source_sets"), F.col("target_sets"), threshold)
        >= threshold
    )
    return pairs.filter(is_match).select("source", "target")
