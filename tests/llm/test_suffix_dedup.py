"""Test suffix sorting and substring deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import suffix_dedup
from changeflow.llm.difference_cover import suffix_array
from changeflow.llm.parcels import Exchange
from changeflow.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 3), max_size=100))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_suffix_array_handles_symbols_too_large_to_pack_as_triples():
    symbols = np.random.default_rng(0).integers(1, 4, 500)
    assert suffix_array(symbols * 10**8).tolist() == suffix_array(symbols).tolist()


@pytest.mark.parametrize(("min_bytes", "fanout"), [(17, 512), (50, 512), (50, 2)])
def test_handles_duplicates_near_duplicates_and_edge_cases(
    documents, monkeypatch, min_bytes, fanout
):
    monkeypatch.setattr("changeflow.llm.parcels.MAX_FANOUT", fanout)
    monkeypatch.setattr("changeflow.llm.parcels.TEXT_BYTES_PER_BUCKET", 50_000)
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(5, 200)) for _ in range(20)]
    copies = [
        apply_random_edits(rng, text, edits)
        for text in originals
        for edits in (0, 1, 4)
    ]
    noise = ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(10)]
    texts = originals + copies + noise + ["ab" * 40, "b" + "ab" * 70 + "b"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_texts()]
    expected = brute_force.remove_repeated_spans(rows, min_bytes)
    assert_rows(remove_duplicate_substrings(documents(rows), min_bytes), expected)


def test_removes_only_full_windows_seen_in_earlier_documents(documents):
    passage = "".join(random.Random(2).choices("abcdefgh", k=50))
    halves = [passage[:25], passage[25:]]
    repeated = f"{passage}|{passage}"
    texts = [*halves, repeated, f"<{passage[:49]}>", f"[{passage}]"]
    modified_df = remove_duplicate_substrings(documents(list(enumerate(texts)))).filter(
        "size(removed) > 0"
    )
    assert_rows(modified_df, [(4, 52, [(1, 51)], b"[]")])


def test_hot_passage_is_distributed_across_shards(documents, monkeypatch):
    hot_anchor_results = []
    original_hot_anchors = suffix_dedup.hot_anchors

    def spy_hot_anchors(parcels):
        hot_anchor_results.append(original_hot_anchors(parcels))
        return hot_anchor_results[-1]

    monkeypatch.setattr(suffix_dedup, "MIN_HOT_COUNT", 1)
    monkeypatch.setattr("changeflow.llm.suffix_shards._SEGMENTS_PER_CHUNK", 3)
    monkeypatch.setattr("changeflow.llm.suffix_shards._LEADING_SEGMENTS", 1)
    monkeypatch.setattr(Exchange, "sized_for", lambda _: Exchange(8))
    monkeypatch.setattr(suffix_dedup, "hot_anchors", spy_hot_anchors)
    rng = random.Random(3)
    passage = generate_text(rng, 7)
    rows = [
        (n, f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}")
        for n in range(400)
    ]
    assert_rows(
        remove_duplicate_substrings(documents(rows)),
        brute_force.remove_repeated_spans(rows, 50),
    )
    assert len(hot_anchor_results[0])


def test_exact_duplicate_detection_requires_suffix_array(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MIN_HOT_COUNT", 1)
    monkeypatch.setattr(
        "changeflow.llm.suffix_shards.suffix_array", lambda _: np.zeros(0, int)
    )
    texts = [generate_text(random.Random(n // 198), 30) for n in range(200)]
    assert (
        remove_duplicate_substrings(documents(list(enumerate(texts))))
        .filter("size(removed) > 0")
        .isEmpty()
    )


def test_deduplicates_long_single_byte_run(documents):
    deduped_df = remove_duplicate_substrings(
        documents([(1, "b" + "a" * 51), (2, "a" * 5_000_000 + "b")])
    )
    assert_rows(
        deduped_df,
        [(1, 52, [], b"b" + b"a" * 51), (2, 5_000_001, [(0, 5_000_000)], b"b")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(documents, rows):
    assert_rows(
        remove_duplicate_substrings(documents(rows)),
        brute_force.remove_repeated_spans(rows, 50),
    )
