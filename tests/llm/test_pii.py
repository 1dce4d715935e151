"""Test PII seed detection, bootstrapping and redaction. All addresses and numbers are synthetic."""

import random
import time
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from changeflow.llm.mentions import find_seeds, find_seed_spans
from changeflow.llm.pii import find_personal_data, redact
from changeflow.llm.tables import store
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows
from tests.support.metrics import Run

FRAGMENTS = [
    *(
        "a",
        "é",
        "😀",
        "@",
        ".",
        "-",
        "_",
        "+",
        " ",
        "(",
        ")",
        "0",
        "7",
        "٣",
        "255",
        "256",
        "0001",
    ),
    *("b.org", "1.2.3", "4111 1111 1111 1111", "4222222222222", "+49 30 123456"),
]


def extract_identifiers(detections, rows):
    return sorted(
        rows[row.doc_id][1][span.start : span.end]
        for row in detections.spans.collect()
        for span in row.spans
        if span.kind == "identifier"
    )


@settings(database=None, deadline=None, max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_seed_spans_match_reference_patterns(text):
    assert list(find_seed_spans(text)) == brute_force.seed_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "@a.", "+1(", "a-"])
def test_seed_detection_takes_linear_time_on_repetitive_input(unit):
    start = time.process_time()
    find_seeds(unit * 100_000 + " @")
    assert time.process_time() - start < 5


def test_detects_seeds_in_regular_and_edge_case_rows(documents):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 9)} {''.join(rng.choices(FRAGMENTS, k=9))}"
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "😀 ann@example.org"),
        *make_edge_case_texts(),
    ]
    spans_df = find_personal_data(documents(rows), min_support=1_000).spans.select(
        "doc_id", "spans"
    )
    assert_rows(
        spans_df, [(doc_id, brute_force.seed_spans(text)) for doc_id, text in rows]
    )


@pytest.mark.usefixtures("either_join")
def test_bootstrapping_detects_new_identifiers_but_not_ordinary_numbers(documents):
    phrases = [
        *(f"Customer login: user{n}@example.org" for n in range(20)),
        *(f"customer LOGIN: fox_{n}9" for n in range(8)),
        *(f"chat handle fox_{n}9" for n in range(8)),
        "customer login: johnsmith",
        "customer login: (ab12)",
        "chat handle owl-77x.",
        "greetings to owl-77x",
        *(f"in the host{n}@example.org" for n in range(5)),
        *(f"in the {n}0000s" for n in range(5)),
        *["in the garden"] * 20,
    ]
    rows = [
        (n, f"first{'x' * n} {phrase} last{'x' * n}")
        for n, phrase in enumerate(phrases)
    ]
    detections = find_personal_data(documents(rows))
    repeated_ids = [*(f"fox_{n}9" for n in range(8)), "owl-77x"]
    assert extract_identifiers(detections, rows) == sorted(
        [*repeated_ids, *repeated_ids, "johnsmith", "ab12"]
    )
    trusted_phrases = {pattern.phrase for pattern in detections.patterns.collect()}
    assert trusted_phrases == {"login:", "customer login:", "handle", "chat handle"}


@pytest.mark.parametrize(
    ("options", "everyday"), [({}, 0), ({"min_trusted_share": 0}, 101)]
)
def test_common_token_next_to_trusted_pattern_is_not_an_identifier(
    documents, options, everyday
):
    rng = random.Random(2)
    phrases = [
        *(f"customer login: user{n}@example.org" for n in range(20)),
        "customer login: owl-77x",
        "customer login: utf-8",
        *["utf-8"] * 100,
    ]
    texts = [
        f"{generate_text(rng, 3)} {phrase} {generate_text(rng, 3)}"
        for phrase in phrases
    ]
    rows = list(enumerate([*texts, *["many greetings to owl-77x from here"] * 100]))
    detections = find_personal_data(documents(rows), **options)
    assert (
        extract_identifiers(detections, rows)
        == ["owl-77x"] * 101 + ["utf-8"] * everyday
    )


def test_bootstrapping_long_pattern_chain_matches_brute_force(documents):
    rng = random.Random(3)
    values = [[f"u{n}@example.org" for n in range(12)]]
    values += [
        [f"{name}{'x' * n}" for n in range(4)]
        for name in ("Ann", "bo", "çy", "di", "ed")
    ]
    values[-1][0] = "12 345 678"
    phrases = [
        f"cue{'s' * step} {value}, end{'s' * step}"
        for step, (known, new) in enumerate(pairwise(values))
        for value in known * 8 + new
    ]
    rows = list(
        enumerate(
            f"{generate_text(rng, 5)} {phrase}\n{generate_text(rng, 5)}"
            for phrase in phrases
        )
    )
    expected = brute_force.find_pii(rows)
    assert_rows(
        find_personal_data(documents(rows)).spans.select("doc_id", "spans"), expected
    )
    detected_values = {
        rows[n][1][start:end] for n, spans in expected for _, start, end in spans
    }
    assert detected_values == {value for step_values in values for value in step_values}


def test_common_word_in_trusted_context_does_not_shuffle_corpus(
    documents, configure, monkeypatch
):
    rng, shuffled_row_counts = random.Random(4), []

    def store_with_metrics(df):
        shuffled_row_counts.append(Run(df).shuffled_rows)
        return store(df)

    values = [*(f"user{n}@example.org" for n in range(20)), "the", "owl-77x"]
    texts = [generate_text(rng, 30).replace(" ", " the ") for _ in range(1_000)]
    rows = list(enumerate([*texts, *(f"customer login: {value}" for value in values)]))
    corpus = store(documents(rows))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("changeflow.llm.tables.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("changeflow.llm.pii.store", store_with_metrics)
    assert extract_identifiers(find_personal_data(corpus), rows) == ["owl-77x"]
    assert sum(shuffled_row_counts) < sum(len(text.split()) for text in texts) / 10


def test_detects_word_with_many_contexts_once_enough_are_trusted(
    documents, monkeypatch
):
    monkeypatch.setattr("changeflow.llm.pii._STRIDES", (1,))
    phrases = [
        *(f"login: user{n}@example.org" for n in range(20)),
        *(
            f"{context} fox_{n}"
            for context in ("login:", "handle", "handle", "handle")
            for n in range(4)
        ),
        *(
            f"{context} owl"
            for context in ("login:", "handle", *(f"word{n}" for n in range(98)))
        ),
    ]
    rows = list(enumerate(phrases))
    detections = find_personal_data(documents(rows))
    assert_rows(detections.spans.select("doc_id", "spans"), brute_force.find_pii(rows))
    assert extract_identifiers(detections, rows).count("owl") == 100


def test_redaction_merges_overlapping_spans_and_preserves_other_text(table):
    rows = [
        (
            "😀 0123456789 z",
            [("ip", 8, 12), ("email", 2, 6), ("card", 3, 7)],
            "😀 [EMAIL]5[IP] z",
        ),
        ("clean", [], "clean"),
        ("clean", None, "clean"),
        (None, None, None),
    ]
    ddl = "text string, spans array<struct<kind string, start int, end int>>, expected string"
    redacted = table(ddl, rows).select(redact(col("text"), col("spans")), "expected")
    assert_rows(redacted, [(expected, expected) for *_, expected in rows])


def test_empty_input(documents):
    detections = find_personal_data(documents([]))
    assert detections.spans.isEmpty() and detections.patterns.isEmpty()
