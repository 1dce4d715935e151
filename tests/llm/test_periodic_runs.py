"""Test tiled run detection against a brute-force search of all periods. All texts are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import periodic_runs
from changeflow.llm.periodic_runs import collapse_runs
from changeflow.llm.queries import summarize_runs
from changeflow.llm.run_tiles import z_function
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    parts = (
        generate_nested_repeats(rng, rng.randrange(depth))
        for _ in range(rng.randint(1, 3))
    )
    unit = [word for part in parts for word in part]
    return (unit * 30)[: rng.randint(1, max(5 * len(unit), 30))]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1))
def test_z_function_matches_brute_force(symbols):
    lengths = range(len(symbols) + 1)
    expected = [
        max(n for n in lengths if symbols[i:][:n] == symbols[:n]) for i in lengths[:-1]
    ]
    assert z_function(symbols, len(symbols)) == expected


@pytest.mark.parametrize(
    ("limits", "small_tiles", "either_join"),
    [
        ((24, 3), False, "broadcast"),
        ((24, 3), True, "shuffle"),
        ((2, 2), True, "broadcast"),
    ],
    indirect=["either_join"],
)
def test_runs_and_collapsed_texts_match_brute_force(
    documents, monkeypatch, limits, small_tiles, either_join
):
    if small_tiles:
        for name, value in {
            "TILE_WORDS": 30,
            "TILE_BOUNDARIES": 1,
            "LONG_TEXT_BYTES": 500,
        }.items():
            monkeypatch.setattr(periodic_runs, name, value)
    rng = random.Random(1)
    texts = [" ".join(generate_nested_repeats(rng, 4)) for _ in range(300)]
    texts += [
        "x " * 23,
        "\tx \r\n" * 24,
        "x\x1cx " * 30,
        f"{generate_text(rng, 700)}\x0b" * 3,
    ]
    rows = [
        *enumerate(texts),
        (301, texts[301]),
        (301, texts[0]),
        (None, texts[301]),
        *make_edge_case_texts(),
    ]
    expected = [
        (doc_id, *brute_force.periodic_runs(text, *limits)) for doc_id, text in rows
    ]
    assert max(len(runs) for _, runs, _ in expected) > 5
    assert_rows(collapse_runs(documents(rows), *limits), expected)


def test_long_repetition_is_detected_as_single_run(documents):
    collapsed = collapse_runs(documents([(1, f"start {'round and ' * 150_000}end")]))
    assert_rows(collapsed, [(1, [(1, 2, 300_000)], "start round and end")])


def test_most_repeated_run_breaks_ties_by_earliest_start(documents):
    texts = ["a b c " * 12 + "d e " * 12, "a b c " * 12 + "d e " * 12 + "d", "no run"]
    summary = summarize_runs(documents(list(enumerate(texts))))
    assert_rows(
        summary.drop("runs_sha256", "collapsed_sha256"),
        [
            (0, 2, 0, 36, 3, 12_000),
            (1, 2, 36, 25, 2, 12_500),
            (2, 0, None, None, None, None),
        ],
    )


def test_empty_input(documents):
    assert collapse_runs(documents([])).isEmpty()
