import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook import scratch
from daybook.llm import blocks, kneser_ney, ngrams
from daybook.llm.cross_entropy import cross_entropy_difference
from daybook.llm.ngrams import Vocabulary, compute_cross_entropies
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    prose,
    words_and_marks,
)
from tests.support import measured, collect_rows

TRAINING_TEXTS = [prose(n, 60, 20 + 5 * n) + "." for n in range(30)]
IN_DOMAIN_TEXTS = [prose(100 + n, 60, 30) + "." for n in range(16)]
OUT_OF_DOMAIN_TEXTS = [prose(200 + n, 60).replace(" ", "## ") for n in range(4)]
ROWS = [
    *make_document_rows(IN_DOMAIN_TEXTS + OUT_OF_DOMAIN_TEXTS),
    *EDGE_CASE_DOCUMENTS,
]


def extract_ngrams(text, vocabulary, order):
    words = [word if word in vocabulary else "<unk>" for word in words_and_marks(text)]
    tokens = ["<s>"] * (order - 1) + words + ["</s>"]
    return list(zip(*(tokens[n:] for n in range(order))))


def build_interpolated_model(counts, discount, lower_order_model):
    """Return the textbook interpolated probability function for one n-gram order."""
    context_totals = Counter()
    backoff_mass = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discount(count)

    def probability(ngram):
        if not context_totals[ngram[:-1]]:
            return lower_order_model(ngram[1:])
        discounted_count = (
            counts[ngram] - discount(counts[ngram]) if counts[ngram] else 0
        )
        return (
            discounted_count + backoff_mass[ngram[:-1]] * lower_order_model(ngram[1:])
        ) / context_totals[ngram[:-1]]

    return probability


def reference_kneser_ney(counts, order, n_outcomes):
    if not order:
        return lambda _: 1 / n_outcomes
    n, discounts = Counter(counts.values()), [0.5, 1.0, 1.5]
    if all(n[k] for k in range(1, 5)):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    lower_order_model = reference_kneser_ney(
        Counter(ngram[1:] for ngram in counts), order - 1, n_outcomes
    )
    return build_interpolated_model(
        counts, lambda count: discounts[min(count, 3) - 1], lower_order_model
    )


def reference_bigram_model(texts, vocabulary, discount):
    bigrams = [
        bigram for text in texts for bigram in extract_ngrams(text, vocabulary, 2)
    ]
    unigram_counts = Counter(bigram[1:] for bigram in bigrams)
    total = len(bigrams) + len(vocabulary) + 2
    return build_interpolated_model(
        Counter(bigrams),
        lambda _: discount,
        lambda word: (unigram_counts[word] + 1) / total,
    )


def reference_losses(probability, vocabulary, order):
    losses_by_doc = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        losses_by_doc[doc_id] += (
            -math.log2(probability(ngram))
            for ngram in extract_ngrams(text, vocabulary, order)
        )
    return pytest.approx(
        {n: sum(losses) / len(losses) for n, losses in losses_by_doc.items()}, abs=1e-4
    )


@pytest.fixture(scope="module")
def trigram_model(spark):
    return kneser_ney.train(
        create_documents_df(
            spark, make_document_rows([*TRAINING_TEXTS, TRAINING_TEXTS[0]])
        )
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_kneser_ney_losses_match_recursive_formula(spark, trigram_model, order):
    train_df = create_documents_df(spark, make_document_rows(TRAINING_TEXTS))
    model = (
        trigram_model
        if order == 3
        else kneser_ney.train(train_df, order, max_examples=None)
    )
    vocabulary = {word for text in TRAINING_TEXTS for word in words_and_marks(text)}
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngram in extract_ngrams(text, vocabulary, order)
    )
    probability = reference_kneser_ney(counts, order, len(vocabulary) + 2)
    losses = collect_rows(
        compute_cross_entropies(create_documents_df(spark, ROWS), model),
        "doc_id",
        "loss",
    )
    assert dict(losses) == reference_losses(probability, vocabulary, order)


def test_perplexity_threshold_is_per_language_quantile(spark, trigram_model):
    null_lang_rows = [
        (500 + n, text, None, "a")
        for n, text in enumerate([*OUT_OF_DOMAIN_TEXTS, OUT_OF_DOMAIN_TEXTS[0]])
    ]
    rows = [
        *make_document_rows(IN_DOMAIN_TEXTS + OUT_OF_DOMAIN_TEXTS),
        *null_lang_rows,
        (600, None, "en", "a"),
        (601, " ", "xx", "a"),
    ]
    classified = kneser_ney.classify(
        create_documents_df(spark, rows), trigram_model, 0.8
    ).collect()
    assert {row.doc_id for row in classified if row.keep and row.lang} == set(range(16))
    perplexities = sorted(row.perplexity for row in classified if row.lang is None)
    assert {row.threshold for row in classified if row.lang is None} == {
        perplexities[3]
    }
    assert {(row.perplexity, row.keep) for row in classified if row.doc_id >= 600} == {
        (None, False)
    }


def test_training_uses_all_texts_by_default(spark):
    model = kneser_ney.train(
        create_documents_df(spark, make_document_rows([f"w{n}" for n in range(4100)]))
    )
    assert model.vocabulary.value.n_outcomes == 4100 + 2


def test_words_over_broadcast_limit_keep_their_counts(spark, trigram_model):
    join_based_model = kneser_ney.train(
        create_documents_df(spark, make_document_rows(TRAINING_TEXTS)), max_words=20
    )
    docs_df = create_documents_df(spark, ROWS)
    expected = collect_rows(compute_cross_entropies(docs_df, trigram_model))
    assert (
        collect_rows(compute_cross_entropies(docs_df, join_based_model, n_splits=2))
        == expected
    )


def test_split_scoring_tokenizes_each_text_once(spark, trigram_model, monkeypatch):
    n_texts = spark.sparkContext.accumulator(0)
    original_ask = ngrams._ask

    def ask_spy(batches, **kwargs):
        batches = list(batches)
        n_texts.add(sum(map(len, batches)))
        return original_ask(batches, **kwargs)

    monkeypatch.setattr(ngrams, "_ask", ask_spy)
    kneser_ney.classify(create_documents_df(spark, ROWS), trigram_model).collect()
    assert n_texts.value == len(ROWS)


def test_scoring_does_not_shuffle_the_model(spark):
    word_ids = np.random.default_rng(1).integers(5000, size=(20, 10_000))
    texts = [" ".join(f"w{word_id}" for word_id in row) for row in word_ids]
    model = kneser_ney.train(create_documents_df(spark, make_document_rows(texts)))
    with measured(spark) as metrics:
        assert (
            kneser_ney.classify(
                create_documents_df(spark, make_document_rows([texts[0][:200]])), model
            ).count()
            == 1
        )
    assert (
        metrics.bytes_shuffled
        < model.shards.selectExpr("sum(length(block))").first()[0] / 10
    )


def test_replicating_small_model_preserves_losses(spark, trigram_model, monkeypatch):
    docs_df = create_documents_df(spark, ROWS)
    expected = collect_rows(compute_cross_entropies(docs_df, trigram_model))
    monkeypatch.setattr(ngrams, "_TEXT_BYTES_PER_COPY", 4000)
    assert collect_rows(compute_cross_entropies(docs_df, trigram_model)) == expected


def test_training_leaves_catalog_unchanged(spark, trigram_model, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch, "_shared_root", lambda _: str(tmp_path / "check points [1]")
    )
    docs_df = create_documents_df(spark, ROWS)
    tables_before = spark.catalog.listTables()
    model = kneser_ney.train(
        create_documents_df(spark, make_document_rows(TRAINING_TEXTS))
    )
    assert spark.catalog.listTables() == tables_before
    assert collect_rows(compute_cross_entropies(docs_df, model)) == collect_rows(
        compute_cross_entropies(docs_df, trigram_model)
    )


def test_max_examples_limits_training_sample(spark):
    model = kneser_ney.train(
        create_documents_df(spark, make_document_rows("abcdefgh")),
        order=1,
        max_examples=3,
    )
    assert len(model.vocabulary.value.hashes) == 3


@pytest.mark.parametrize("discount", [0.7, 1.0])
def test_cross_entropies_match_reference_bigram_models(spark, discount):
    word_counts = Counter(
        word for text in TRAINING_TEXTS for word in words_and_marks(text)
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    docs_df = create_documents_df(spark, ROWS)
    target_df = create_documents_df(spark, make_document_rows([*TRAINING_TEXTS, None]))
    scored = cross_entropy_difference(docs_df, target_df, discount=discount).collect()
    corpora = {
        "target_loss": [*TRAINING_TEXTS, None],
        "background_loss": [row[1] for row in ROWS],
    }
    for loss_col, texts in corpora.items():
        expected = reference_losses(
            reference_bigram_model(texts, vocabulary, discount), vocabulary, 2
        )
        assert {row.doc_id: row[loss_col] for row in scored} == expected
    scores = {row.doc_id: row.score for row in scored}
    assert max(scores[n] for n in range(16)) < min(scores[n] for n in range(16, 20))


def test_vocabulary_over_broadcast_limit_is_not_truncated(spark, either_join):
    docs_df = create_documents_df(spark, ROWS)
    target_df = create_documents_df(spark, make_document_rows([*TRAINING_TEXTS, None]))
    expected_df = cross_entropy_difference(docs_df, target_df, discount=0.7)
    actual_df = cross_entropy_difference(docs_df, target_df, max_words=20, discount=0.7)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_word_filter_false_positives_stay_out_of_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_word_filter", lambda *_: np.array([-1]))
    docs_df = create_documents_df(spark, ROWS)
    target_df = create_documents_df(spark, make_document_rows(TRAINING_TEXTS))
    actual_df = cross_entropy_difference(docs_df, target_df, max_words=20)
    assert collect_rows(actual_df) == collect_rows(
        cross_entropy_difference(docs_df, target_df)
    )


def test_word_over_broadcast_limit_does_not_shuffle_every_bigram(spark):
    word_ids = np.random.default_rng(1).integers(400, size=(20, 5000))
    texts = [" ".join(f"w{word_id}" for word_id in row) for row in word_ids]
    docs_df = create_documents_df(spark, make_document_rows([*texts, "seldom seldom"]))
    with measured(spark) as metrics:
        assert (
            len(cross_entropy_difference(docs_df, docs_df, max_words=400).collect())
            == 21
        )
    assert metrics.rows_shuffled < word_ids.size / 5


def test_models_trained_on_empty_input_are_uniform(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, make_document_rows(["a b"]))
    model = kneser_ney.train(empty_df)
    assert collect_rows(kneser_ney.classify(docs_df, model), "perplexity", "keep") == [
        (2.0, True)
    ]
    assert kneser_ney.classify(empty_df, model).count() == 0
    assert collect_rows(cross_entropy_difference(docs_df, empty_df), "target_loss") == [
        (1.0,)
    ]
    assert cross_entropy_difference(empty_df, empty_df).count() == 0


def test_capped_vocabulary_keeps_most_frequent_words(spark):
    docs_df = create_documents_df(spark, make_document_rows(["a a a b b c c d e"]))
    assert [
        len(Vocabulary.of(docs_df, 1, max_size).hashes) for max_size in (0, 2, 3, 5)
    ] == [0, 1, 3, 5]


def test_blocks_round_trip_int64_values():
    values = np.array([[0, -1, 2**63 - 1, -(2**63)], [1, 2, 3, 4]])
    assert (blocks.unpack(blocks.pack(values)) == values).all()
    assert blocks.unpack(blocks.pack(values[:, :0])).shape == (2, 0)


@pytest.mark.parametrize("n_entries", [1, 2, 3, 8, 9, 10, 17, 25])
def test_blocks_round_trip_int64_runs(n_entries):
    runs = np.repeat(
        [[0] * 5, [-(2**63), 2**63 - 1, 0, -1, 256], [7, 7, 300, 7, 0]], 5, axis=1
    )
    assert (
        blocks.unpack(blocks.pack(runs[:, :n_entries])).tolist()
        == runs[:, :n_entries].tolist()
    )


def test_blocks_compress_runs_with_low_overhead():
    rng = np.random.default_rng(1)
    ids = rng.integers(2**21, size=(1, 10_000))
    runs = ids.repeat(rng.integers(1, 6, size=ids.size), axis=1)
    assert len(blocks.pack(runs)) < 1.25 * len(blocks.pack(ids))
