from itertools import islice

import pytest
from pyspark.sql import functions as F

from daybook.frames import create_local_df
from daybook.llm.spot_signatures import (
    SpotConfig,
    fingerprint,
    jaccard,
    signature_similarity,
    near_duplicate_groups,
    signature_sets,
    signatures,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bare_words,
    create_documents_df,
    apply_random_edits,
    get_min_component_ids,
    make_document_rows,
    prose,
)
from tests.support import sort_rows, collect_rows


def reference_signatures(text, config=SpotConfig()):
    words = bare_words(text)
    stop_words = {*config.anchors, *config.fillers}
    signature_set = set()
    for position, word in enumerate(words):
        if word in config.anchors:
            following_words = (
                words[n]
                for n in range(position, len(words))
                if words[n] not in stop_words
            )
            content_words = list(
                islice(following_words, config.distance * config.chain_length)
            )
            if chain := content_words[config.distance - 1 :: config.distance]:
                signature_set.add((word, *chain))
    if len(signature_set) < config.min_signatures:
        signature_set |= {
            tuple(words[n : n + config.chain_length + 1]) for n in range(len(words))
        }
    return frozenset(signature_set)


def reference_jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def reference_signature_sets(text):
    return reference_signatures(
        text, SpotConfig(min_signatures=0)
    ), reference_signatures(text)


def reference_similarity(left, right):
    spot_sets, fallback_sets = zip(left, right)
    return reference_jaccard(
        *(
            spot_sets
            if max(map(len, spot_sets)) >= SpotConfig().min_signatures
            else fallback_sets
        )
    )


def make_short_text(n_signatures, topic="a", ending="z"):
    """Return a 50-word text whose last 20 words are not part of any spot signature."""
    words = [*(f"{topic}{n}" for n in range(30)), *(f"{ending}{n}" for n in range(20))]
    words[: 4 * n_signatures : 4] = ["the"] * n_signatures
    return " ".join(words)


@pytest.mark.parametrize(
    "spots", [SpotConfig(), SpotConfig(distance=2, chain_length=2, min_signatures=0)]
)
def test_signatures_and_similarities_match_reference(spark, spots):
    texts = [
        prose(1),
        apply_random_edits(prose(1), 1, 5),
        prose(1).upper(),
        *(r[1] for r in EDGE_CASE_DOCUMENTS),
    ]
    pairs = [
        (n, *pair)
        for n, pair in enumerate([*zip(texts, texts[1:]), (texts[0], texts[2])])
    ]
    pairs_df = create_local_df(spark, pairs, "n int, a string, b string")
    signatures_df = pairs_df.withColumns(
        {name: signatures(F.col(name), spots) for name in "ab"}
    )
    same_fingerprint = fingerprint(signatures_df.a) == fingerprint(signatures_df.b)
    actual_df = signatures_df.select(
        "n",
        F.size("a"),
        jaccard(signatures_df.a, signatures_df.b).alias("likeness"),
        same_fingerprint,
    )
    reference_sets = [
        (n, reference_signatures(a, spots), reference_signatures(b, spots))
        for n, a, b in pairs
    ]
    assert collect_rows(actual_df) == [
        (n, len(a), reference_jaccard(a, b), a == b) for n, a, b in reference_sets
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_brute_force(spark, threshold):
    footer = prose("footer", 30)
    revisions = [prose("drift", 200)]
    for step in range(25):
        revisions.append(apply_random_edits(revisions[-1], step, 3 + step % 4))
    edited_copies = [
        apply_random_edits(prose(n % 5, 150), n, n % 13) for n in range(120)
    ]
    prefixes = [
        prose("grows", n_words) for n_words in (60, 70, 90, 110, 160, 200, 390, 900)
    ]
    texts = [*revisions, *(f"{copy} {footer}" for copy in edited_copies), *prefixes]
    texts += (make_short_text(n % 8, f"t{n // 3}x", f"e{n % 5}x") for n in range(60))
    rows = [*make_document_rows(texts), *EDGE_CASE_DOCUMENTS]

    doc_signatures = [
        (doc_id, reference_signature_sets(text)) for doc_id, text, *_ in rows
    ]
    component_ids = get_min_component_ids(
        doc_signatures,
        lambda left, right: reference_similarity(left, right) >= threshold,
    )
    groups_df = near_duplicate_groups(create_documents_df(spark, rows), threshold)
    expected = zip((row[0] for row in rows), component_ids)
    assert collect_rows(groups_df, "doc_id", "component_id") == sort_rows(expected)


def test_falls_back_to_shingles_only_if_both_texts_have_few_signatures(spark):
    pairs = [
        (make_short_text(4), make_short_text(5)),
        (make_short_text(5), make_short_text(4)),
        ("b c d", "x b c d"),
    ]
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    actual_df = pairs_df.select(
        signature_similarity(
            signature_sets(pairs_df.a), signature_sets(pairs_df.b)
        ).alias("alike")
    )
    assert collect_rows(actual_df) == [(0.75,), (0.8,), (0.8,)]


def test_groups_near_duplicates_across_min_signatures_boundary(spark):
    across_boundary = [
        make_short_text(4),
        make_short_text(5),
        make_short_text(4, ending="y"),
    ]
    below_minimum = [make_short_text(4, "b", "v"), make_short_text(4, "b", "w")]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, make_document_rows(across_boundary + below_minimum))
    )
    assert collect_rows(groups_df, "doc_id", "component_id") == list(
        enumerate([0, 0, 0, 3, 4])
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
