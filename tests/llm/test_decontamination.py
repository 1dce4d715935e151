"""Test the prefix-filtered join against a brute-force search over all windows."""

import random

import pytest

from changeflow.llm.decontamination import find_windows, measure_contamination
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_texts, generate_text, with_clashing_columns
from tests.support.datasets import assert_rows


@pytest.fixture
def benchmark_of(table):
    return lambda items: with_clashing_columns(
        table("item_id bigint, text string", items)
    )


@pytest.mark.usefixtures("either_join")
def test_matches_reference_on_leaks_near_misses_and_edge_cases(documents, benchmark_of):
    rng = random.Random(1)
    questions = [generate_text(rng, rng.randint(3, 30)) for _ in range(20)]
    short_items = ["Word", "ka lo", "q " * 12, "", "?!", None]
    items = [
        *enumerate([*questions, questions[0], *short_items]),
        (3, questions[3]),
        (None, "mi mi"),
    ]
    texts = ["q " * 9, "q " * 25, "lo ka"]
    for question in questions:
        words = question.split()
        texts += [
            question,
            f"{generate_text(rng, 20)} {', '.join(words).replace('ka', 'KA')}\n{generate_text(rng, 5)}",
            " ".join(words[1:10]),
            " ".join([*words[:11], "other", *words[12:], *words[-10:]]),
            question.upper(),
        ]
    rows = [*enumerate(texts), *make_edge_case_texts()]
    actual = measure_contamination(documents(rows), benchmark_of(items))
    assert_rows(actual, brute_force.find_contamination(rows, items, 10))


def test_lower_containment_threshold_allows_one_word_substitution(
    documents, benchmark_of
):
    texts = [
        "a b c d X f g h i j",
        "a b X d e f g X i j",
        "z X b c d e f g h i X",
        "a b c d e f g",
    ]
    benchmark = benchmark_of([(7, "a b c d e f g h i j")])
    matches = find_windows(
        documents(list(enumerate(texts))), benchmark, containment=0.6
    )
    assert_rows(
        matches.select("doc_key.doc_id", "start", "item_ids"),
        [(0, 0, [7]), (2, 1, [7])],
    )


@pytest.mark.usefixtures("either_join")
def test_handles_header_shared_by_many_items_and_documents(documents, benchmark_of):
    header = "answer the following question with a single word and give no reasons"
    items = [(n, f"{header} case {n}") for n in range(300)]
    rows = [
        (n, f"page {n} {header} case {n % 7}" if n % 3 else f"page {n}")
        for n in range(300)
    ]
    actual = measure_contamination(documents(rows), benchmark_of(items))
    assert_rows(actual, brute_force.find_contamination(rows, items, 10))


def test_empty_tables(documents, benchmark_of):
    assert_rows(measure_contamination(documents([]), benchmark_of([(1, "a b")])), [])
    assert_rows(
        measure_contamination(documents([(1, "a b")]), benchmark_of([])),
        [(1, 2, 0, [])],
    )
