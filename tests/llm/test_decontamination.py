import pytest

from daybook.frames import create_local_df
from daybook.llm.decontamination import SearchConfig, drop_contaminated, find_leaks
from daybook.llm.queries import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bare_words,
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    prose,
)
from tests.support import sort_rows, collect_rows

TEXTS = [
    prose(f"item {n}", size)
    for n, size in enumerate([5, 6, 9, 14, 21, 37, 60, 140, 700])
]
BENCHMARK_ITEMS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (None, TEXTS[4]),
    (20, None),
    (21, ""),
    (22, "the"),
]


def shingles(text):
    words = bare_words(text)
    return set(zip(*(words[n:] for n in range(5))))


def generate_contaminated_texts():
    for n, item in enumerate(TEXTS):
        words = item.split()
        head = " ".join(words[: len(words) // 2])
        tail = " ".join(words[len(words) // 2 :])
        yield item
        yield f"{prose(n, 20_000)} “{item.upper().replace(' ', ',\n')}”"
        yield f"{head} {prose(n, 900)} {tail}"
        yield from (
            f"{prose(n)} {apply_random_edits(item, n, n_edits)} {prose(-n)}"
            for n_edits in (1, 2, 6, 30)
        )


@pytest.mark.parametrize("threshold, index_bytes", [(0.8, 2**20), (0.4, 6000)])
def test_leaks_match_brute_force(spark, threshold, index_bytes):
    rows = [
        *make_document_rows(generate_contaminated_texts()),
        *EDGE_CASE_DOCUMENTS,
        *[(None, TEXTS[0], None, None)] * 2,
    ]
    expected = []
    for doc_id, text, *_ in rows:
        doc_shingles = shingles(text)
        for item_id, item in set(BENCHMARK_ITEMS):
            n_shared = len(doc_shingles & shingles(item))
            item_size = len(shingles(item))
            if item_size and n_shared / item_size >= threshold:
                expected.append(
                    (doc_id, item_id, n_shared, item_size, n_shared / item_size)
                )
    benchmark_df = create_local_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    config = SearchConfig(min_containment=threshold)
    leaks_df = find_leaks(
        create_documents_df(spark, rows), benchmark_df, config, index_bytes
    )
    assert any(containment < 1 for *_, containment in expected)
    assert collect_rows(leaks_df) == sort_rows(expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = create_documents_df(
        spark, [*make_document_rows(TEXTS), *EDGE_CASE_DOCUMENTS]
    )
    clean_df = drop_contaminated(
        docs_df, create_local_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    )
    assert collect_rows(clean_df) == collect_rows(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], BENCHMARK_ITEMS), (TEXTS, []), ([None, "the"], BENCHMARK_ITEMS)],
)
def test_empty_or_too_short_input_has_no_leaks(spark, texts, items):
    docs_df = create_documents_df(spark, make_document_rows(texts))
    assert (
        find_leaks(docs_df, create_local_df(spark, items, SCHEMAS["benchmark"])).count()
        == 0
    )
