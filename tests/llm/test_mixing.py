import random
from collections import Counter

import pytest

from daybook.frames import create_local_df
from daybook.llm import mixing
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import collect_rows

_rng = random.Random(3)
SOURCES = ["hot"] * 30 + ["b"] * 8 + ["B"] * 6 + [None] * 4 + ["c", "é"]
ROWS = [(n, "w " * _rng.randrange(40), "en", _rng.choice(SOURCES)) for n in range(6000)]
WEIGHTS = {"B": 5, "b": 2, "c": 1, "hot": 5, "é": 2, None: 1}
BUDGETS = (0.0, 0.1, 1.0, 2.5, 9.0)


def reference_targets(sizes, word_budget):
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        rate = (word_budget - sum(capped.values())) / sum(
            WEIGHTS[source] for source in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if rate * WEIGHTS[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: rate * WEIGHTS[source] for source in uncapped}
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = create_documents_df(spark, ROWS)
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, (5, 2, 1)), BUDGETS
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_sampling_matches_sorting_by_hash(plan, budget):
    sorted_rows = sorted(
        plan.sizes.select("hash", "doc_id", "key.value", "size").collect()
    )
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(text.split())
    targets = reference_targets(sizes, budget * sizes.total())
    remaining = {source: targets[source] % sizes[source] for source in sizes}
    expected = {}
    for _, doc_id, source, size in sorted_rows:
        expected[doc_id] = size * (
            targets[source] // sizes[source] + (2 * remaining[source] >= size)
        )
        remaining[source] -= size

    allocations = plan.ledger(budget).collect()
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    assert {row.source: row.source_size for row in allocations} == sizes
    assert {row.doc_id: row.taken for row in allocations} == expected


def test_mixes_are_nested_and_match_planned_allocations(spark, plan, either_join):
    docs_df = create_documents_df(spark, ROWS)
    small_mix, large_mix = (
        Counter(collect_rows(plan.apply(docs_df, budget), "doc_id"))
        for budget in (0.1, 1.0)
    )
    assert small_mix < large_mix
    assert large_mix == Counter(
        {(row.doc_id,): row.copies for row in plan.ledger().collect()}
    )
    assert plan.apply(docs_df).dtypes == docs_df.dtypes


def test_handles_edge_case_rows_and_weights(spark):
    weight_rows = [
        ("b", 1.0),
        ("b", 2.0),
        ("c", 1.0),
        ("a", None),
        (None, 4.0),
        ("absent", 9.0),
    ]
    weights_df = create_local_df(spark, weight_rows, "source string, weight double")
    allocations = (
        mixing.plan_mix(create_documents_df(spark, EDGE_CASE_DOCUMENTS), weights_df)
        .ledger()
        .collect()
    )
    expected_sizes = Counter(
        (row[0], len((row[1] or "").encode().split())) for row in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_sizes
    assert {row.source for row in allocations if row.taken} == {"b", "c"}
    assert {row.copies for row in allocations if row.source == "c"} == {3}


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_documents_df(spark, [])
    plan = mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (1,)))
    assert plan.ledger().count() == plan.apply(docs_df).count() == 0
