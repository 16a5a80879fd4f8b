import random

import pytest
from xxhash import xxh64_intdigest

from daybook.frames import create_local_df
from daybook.llm.hamming_trie import find_spanning_edges
from daybook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    get_min_component_ids,
    make_document_rows,
    prose,
)
from tests.support import sort_rows, collect_rows

ORIGINAL = prose("original", 400)
TEXTS = [
    *(apply_random_edits(ORIGINAL, n, n % 8) for n in range(40)),
    ORIGINAL.replace("the", "THE"),
    "a b",
]
ROWS = [*make_document_rows(TEXTS), *EDGE_CASE_DOCUMENTS]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def within_hamming_distance(distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= distance


def test_groups_match_brute_force(spark, either_join):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in ROWS]
    component_ids = get_min_component_ids(doc_fingerprints, within_hamming_distance(3))
    expected = [
        (n, f"{value:016x}", component_id)
        for (n, value), component_id in zip(doc_fingerprints, component_ids)
    ]
    assert 5 < component_ids.count(0) < 40
    assert collect_rows(
        near_duplicate_groups(create_documents_df(spark, ROWS))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "distance, pair_size", [(0, 99), (2, 9999), (3, 9999), (3, 150), (6, 999)]
)
def test_trie_join_components_match_brute_force(spark, distance, pair_size):
    rng = random.Random(distance)

    def flip_random_bits(value, bits, n_flips):
        return value ^ sum(1 << bit for bit in rng.sample(bits, n_flips))

    centres = [rng.getrandbits(64) for _ in range(200)]
    sparse = [
        flip_random_bits(c, range(64), n)
        for c in centres
        for n in (0, distance, distance + 1)
    ]
    dense = [
        flip_random_bits(centres[0], range(0, 64, 3), rng.randrange(8))
        for _ in range(700)
    ]
    fingerprints = {value - 2**63 for value in sparse + dense}
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")

    edges = set(collect_rows(find_spanning_edges(fingerprints_df, distance, pair_size)))
    actual = find_connected_components(
        fingerprints, lambda left, right: (max(left, right), min(left, right)) in edges
    )
    assert actual == find_connected_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_dense_group_edge_count_is_bounded_by_nodes_per_trie(spark):
    fingerprints_df = spark.range(4096).selectExpr("id * 16 AS fingerprint")
    assert 4095 <= find_spanning_edges(fingerprints_df, 3, 5000).count() < 4 * 4096


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        [
            *make_document_rows([ORIGINAL, ORIGINAL.title().lower(), "b"]),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [None, -5, 0, 2, 1003, 1004, 1005, 1006, 1007, 1007, 1008]
    assert collect_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (n, "fingerprint") for n in expected_ids
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
