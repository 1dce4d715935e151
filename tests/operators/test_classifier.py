"""Test the text classifier against a pure-Python naive Bayes reference."""

import math
import random
from collections import Counter

import pytest

from changeflow.operators import classifier
from changeflow.operators.classifier import DISCOUNT, PRIOR_EXAMPLES, TextClassifier
from tests.support.datasets import assert_rows
from tests.support.metrics import Run

TEXTS = "id bigint, label string, terms array<string>"


def make_examples(count, labels):
    rng = random.Random(1)
    term_lists = (
        [f"term{rng.randrange(vocab_size)}" for vocab_size in (2, 9, count)]
        for _ in range(count)
    )
    return [(n, f"label{n % labels}", terms) for n, terms in enumerate(term_lists)]


def reference_predictions(train_rows, test_rows):
    label_counts = Counter(label for _, label, _ in train_rows)
    term_counts = Counter(
        (term, label) for _, label, terms in train_rows for term in set(terms)
    )

    def score(label, terms):
        prior_count = PRIOR_EXAMPLES * label_counts[label] / len(train_rows)
        counts = [
            term_counts[term, label]
            for term in set(terms or ())
            if term_counts[term, label]
        ]
        factors = [
            label_counts[label],
            *(1 + (count - DISCOUNT) / prior_count for count in counts),
        ]
        return sum(round(math.log(factor) * 1_000_000) for factor in factors), label

    return [
        (n, max(score(label, terms) for label in label_counts)[1])
        for n, _, terms in test_rows
    ]


@pytest.mark.parametrize("broadcast_weights", [0, 200, 1_000_000])
def test_predictions_are_independent_of_broadcast_threshold(
    table, monkeypatch, broadcast_weights
):
    monkeypatch.setattr(classifier, "MAX_BROADCAST_WEIGHTS", broadcast_weights)
    train_rows = make_examples(300, labels=30)
    test_rows = [
        *make_examples(500, labels=1),
        (-1, None, []),
        (-2, None, None),
        (None, None, [None, "x"]),
    ]
    predictions = TextClassifier.fit(table(TEXTS, train_rows), "label").predict(
        table(TEXTS, test_rows), "p"
    )
    assert_rows(
        predictions.select("id", "p"), reference_predictions(train_rows, test_rows)
    )


def test_texts_are_not_shuffled_once_per_label(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = make_examples(2_000, labels=200)
    texts = table(TEXTS, rows)
    run = Run(TextClassifier.fit(texts, "label").predict(texts, "p"))
    assert run.shuffled_rows < 5 * len(rows)
    assert sorted((row.id, row.p) for row in run.rows) == reference_predictions(
        rows, rows
    )
