"""Test the factorisation machine against its definition and the classifier on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest

from changeflow.llm.factorisation import FactorisationMachine, SparseRows
from changeflow.llm.quality import fit_quality_model
from tests.llm.corpora import make_edge_case_texts, generate_text, with_clashing_columns
from tests.support.datasets import assert_rows

SPAM = ["offer", "cheap", "winner", "click"]
# Corruptions that produce low-quality text. The last preserves structure and only replaces words.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(f"{word} {word}" for word in text.split()),
    lambda text: "\n".join([text[:60]] * 12),
    lambda text: " ".join(
        word if n % 3 else SPAM[n % 4] for n, word in enumerate(text.split())
    ),
]


@pytest.fixture
def labels(table):
    return lambda rows: with_clashing_columns(table("doc_id bigint, quality int", rows))


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)))
    features = np.array([4, 0, 2, 7, 8])
    values = rng.normal(size=5)
    entries = list(zip(features[1:], values[1:]))
    linear_term = sum(model.weights[i] * x for i, x in entries)
    factors = model.factors.T
    interaction_term = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    logits = model.logits(SparseRows(features, values, np.array([1, 4])))
    assert logits == pytest.approx(
        [model.weights[4] * values[0], linear_term + interaction_term]
    )


def test_feature_interactions_fit_linearly_inseparable_labels():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    model = FactorisationMachine.fit(
        rows, np.array([1, 0, 0, 1]), features=4, rank=4, steps=400
    )
    assert model.probabilities(rows) == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_classifies_held_out_documents_and_scores_edge_case_rows(documents, labels):
    rng = random.Random(1)
    true_labels = {n: int(rng.random() < 0.7) for n in range(1_200)}
    texts = {n: generate_text(rng, rng.randint(30, 200)) for n in true_labels}
    rows = [
        (n, texts[n] if true_labels[n] else rng.choice(TEXT_CORRUPTIONS)(texts[n]))
        for n in true_labels
    ]
    train_labels = [(n, true_labels[n]) for n in range(900)]
    train_labels += [
        train_labels[0],
        (None, 1),
        (1, None),
        (2, 7),
        (9_008, 0),
        (9_008, 1),
        (5_555, 1),
    ]
    docs = documents([*rows, *make_edge_case_texts()])
    model = fit_quality_model(
        docs, labels(train_labels), metadata=["lang", "source"], max_rows=700
    )
    scores = docs.select("doc_id", model.score()).collect()

    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    held_out_correct = [
        (score >= 0.3) == true_labels[n]
        for n, score in scores
        if n in range(900, 1_200)
    ]
    assert np.mean(held_out_correct) >= 0.97


def test_model_is_independent_of_partitioning(documents, labels):
    rng = random.Random(2)
    docs = documents([(n, generate_text(rng, 20)) for n in range(50)])
    train_labels = labels([(n, n % 2) for n in range(50)])
    input_dfs = docs, docs.coalesce(1)
    model, coalesced_model = (
        fit_quality_model(df, train_labels, max_rows=30, steps=5) for df in input_dfs
    )
    assert np.array_equal(model.machine.factors, coalesced_model.machine.factors)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "Some text")]])
def test_scores_default_to_half_without_labelled_documents(documents, labels, rows):
    docs = documents(rows)
    score = fit_quality_model(docs, labels([(3, 1)])).score()
    assert_rows(docs.select(score), [(0.5,)] * len(rows))
