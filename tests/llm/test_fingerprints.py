"""Test sketch-based diffs against exact set differences. All texts are synthetic."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from changeflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    NUM_HASH_TABLES,
    compare_versions,
    diff_sketches,
    read_fingerprint,
)
from tests.llm.corpora import make_edge_case_texts, with_clashing_columns


def hash_lines(text):
    lines = {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64(line.encode(), 42).digest(), signed=True)
        for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


@pytest.fixture
def versions(table):
    ddl = "doc_id bigint, text string, later string"
    return lambda rows: with_clashing_columns(table(ddl, rows)).withColumn(
        "sketches", lit(0)
    )


@pytest.mark.parametrize("width", [1, DEFAULT_WIDTH])
def test_sketch_diff_matches_exact_paragraph_diff(versions, width):
    rng = random.Random(width)
    edge_cases = make_edge_case_texts()

    def sample_paragraphs(limit):
        return make_paragraphs(rng.choices(range(limit), k=rng.randrange(limit)))

    rows = [(n, sample_paragraphs(n + 1), sample_paragraphs(n + 1)) for n in range(150)]
    rows += [(doc_id, text, rng.choice(edge_cases)[1]) for doc_id, text in edge_cases]
    rows += [rows[50], (1, "a\r\n\n  b \nb", "b\na"), (2, "a b", "a\nb")]
    rows.append(
        (3, make_paragraphs(range(20_000)), make_paragraphs(range(10_000, 25_000)))
    )
    keep_cols = "doc_id", "text", F.col("later").alias("later_text")
    results = compare_versions(versions(rows), ["later"], keep_cols, width).collect()

    assert sorted(map(repr, rows)) == sorted(repr(tuple(row[:3])) for row in results)
    for row in results:
        old = hash_lines(row.text)
        new = hash_lines(row.later_text)
        assert (row.later.removed, row.later.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.later.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.later.fingerprint) == (old == new)
        assert row.fingerprint.count(" ") <= NUM_HASH_TABLES * width
    assert {row.later.width > width for row in results} == {False, True}


def test_stored_fingerprints_recover_small_edit_to_long_text(versions):
    long_text = make_paragraphs(range(5_000))
    rows = [
        (1, long_text, make_paragraphs(range(2, 5_003))),
        (2, long_text, "Other."),
        (3, None, ""),
    ]
    compared = compare_versions(versions(rows), ["later"])
    sketch_cols = map(
        read_fingerprint, (F.col("fingerprint"), F.col("later.fingerprint"))
    )
    sketches = compared.select(
        "doc_id", "later", *(col.alias(name) for col, name in zip(sketch_cols, "ab"))
    )
    diffs = sketches.select(
        "doc_id", "later", diff_sketches(F.col("a"), F.col("b")).alias("again")
    )
    edit, rewrite, empty = sorted(diffs.collect())

    assert edit.again == edit.later[:-1]
    assert (len(edit.again.removed), len(edit.again.added)) == (2, 3)
    assert rewrite.again is None and rewrite.later.likeness == 0
    assert empty.again.likeness == 1


def test_empty_input(versions):
    assert compare_versions(versions([]), ["later"]).collect() == []
