"""Test pointer-jumping alignment against a byte-range reference that tokenizes full texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm.alignment import Aligner, align_tokens, score_links, find_chain_ends
from changeflow.llm.token_pairs import TokenizerPair
from tests.llm.corpora import make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows

FRAGMENTS = [
    *(
        "the",
        "Straße",
        "'s",
        "'",
        ".",
        "?",
        "é",
        "×",
        "42",
        "日",
        "😀",
        "\0",
        "ﬁ",
        "\u0301",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u180e",
    ),
    *("▁", "<|endoftext|>", "<s>", "<0x41>"),
]


def test_find_chain_ends_resolves_long_chains():
    successors = np.minimum(
        np.arange(1, 1_001), np.repeat([0, 699, 999], [1, 699, 300])
    )
    assert Counter(find_chain_ends(successors).tolist()) == {0: 1, 699: 699, 999: 300}


@pytest.mark.parametrize("cached_words", [5, 10_000])
def test_per_word_batch_encoding_matches_full_text_encoding(
    plain_aligner, monkeypatch, cached_words
):
    monkeypatch.setattr("changeflow.llm.token_pairs.MAX_CACHED_WORDS", cached_words)
    byte_level_path, sentencepiece_path = plain_aligner.files
    aligner = Aligner(
        TokenizerPair(
            byte_level_path.read_text("utf-8"), sentencepiece_path.read_bytes()
        )
    )
    text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)

    @settings(database=None, deadline=None, max_examples=400)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_matches_reference(batch):
        for text, actual in zip(
            batch, aligner.align(pa.array(batch)).to_pylist(), strict=True
        ):
            counts, groups, links = plain_aligner.align(text)
            assert list(actual.values())[:5] == [*counts, groups]
            assert {
                (x["a_id"], x["b_id"]): x["count"] for x in actual["links"]
            } == Counter(links)

    assert_matches_reference()


@pytest.mark.parametrize("broadcast_pairs", [10**6, -1])
def test_corpus_scores_match_reference(
    documents, plain_aligner, configure, monkeypatch, broadcast_pairs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("changeflow.llm.alignment.MAX_BROADCAST_PAIRS", broadcast_pairs)
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, n)}{''.join(rng.choices(FRAGMENTS, k=5))}"
        for n in range(80)
    ]
    rows = [*enumerate(texts), (80, "lost ▁ in decoding"), *make_edge_case_texts()]
    scored = score_links(align_tokens(documents(rows), *plain_aligner.files))
    assert_rows(scored, plain_aligner.score(rows))


def test_empty_input_returns_no_rows(documents, plain_aligner):
    assert score_links(align_tokens(documents([]), *plain_aligner.files)).isEmpty()
