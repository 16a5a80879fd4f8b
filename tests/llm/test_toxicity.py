"""The insults here are nonsense words, made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from daybook.frames import create_local_df
from daybook.llm import recurrent, toxicity
from daybook.llm.window_classifier import WindowClassifier
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    prose,
)
from tests.support import collect_rows

INSULTS = ["grawlix", "grawlixes", "frobnik", "frobniks"]
LABEL_SCHEMA = "doc_id long, toxic int"


def add_insults(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def make_examples(start, stop):
    clean_texts = {n: prose(n, 20 + n % 150) for n in range(start, stop)}
    return [text if n % 4 else add_insults(text, n) for n, text in clean_texts.items()]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-5, 1),
        (1002, 0),
        (1006, 0),
        (9999, 1),
    ]
    docs_df = create_documents_df(
        spark, [*make_document_rows(make_examples(0, 300)), *EDGE_CASE_DOCUMENTS]
    )
    return toxicity.train(
        docs_df, create_local_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: w.astype(float) for n, w in recurrent.init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = recurrent.logits_and_backward(weights, inputs, mask)[1](
        d_logits
    )
    baseline = recurrent.logits(weights, inputs, mask) @ d_logits
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = recurrent.logits(weights, inputs, mask) @ d_logits - baseline
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_classifies_held_out_documents(spark, model):
    scored = toxicity.score(
        create_documents_df(spark, make_document_rows(make_examples(400, 600))), model
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in scored) >= 196
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in scored
    )


def test_detects_insults_anywhere_in_long_text_and_in_unseen_forms(model):
    words = prose("long", 5000).split()
    positions = [*range(0, 130, 7), 2500, 4990, 5000]
    texts = [
        " ".join([*words[:n], "Grawlix,", "frobnik", *words[n:]]) for n in positions
    ]
    scores = model.scores(
        pa.array([*texts, f"{prose(1)} grawlixing frobniky", " ".join(words)])
    )
    assert scores[:-1].min() >= toxicity.THRESHOLD > scores[-1]


def test_drop_toxic_preserves_clean_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (None, add_insults(prose(1), 1), None, None)]
    )
    assert collect_rows(toxicity.drop_toxic(docs_df, model)) == collect_rows(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    blank_scores_df = toxicity.score(docs_df, model).filter(
        "doc_id IN (-5, 1001, 1002)"
    )
    assert collect_rows(blank_scores_df, "score") == [(0.0,)] * 3


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(WindowClassifier, "fit", lambda texts, labels, _: list(labels))
    docs_df = create_documents_df(
        spark, make_document_rows(f"{n:010}" for n in range(100))
    )
    labels_df = create_local_df(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    assert sorted(toxicity.train(docs_df, labels_df, max_examples=6)) == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert sorted(toxicity.train(docs_df, labels_df, max_bytes=50)) == [0, 0, 1, 1]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = create_documents_df(spark, make_document_rows(["some words"]))
    untrained_model = toxicity.train(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert collect_rows(toxicity.score(docs_df, untrained_model)) == [(0, 0.0, 0)]
    assert toxicity.score(create_documents_df(spark, []), untrained_model).count() == 0
