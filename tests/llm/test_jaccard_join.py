"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from changeflow.llm import jaccard_join
from changeflow.llm.count_tree import CountTree, meets_jaccard_threshold
from changeflow.llm.jaccard_join import cluster_similar_documents
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def test_count_tree_search_matches_brute_force_upper_bound_filter():
    rng = np.random.default_rng(0)
    threshold = Fraction(4, 5)
    centres = rng.poisson(rng.integers(1, 9, (40, 1)), (40, 16))
    points = centres[rng.integers(40, size=700)] + rng.poisson(0.2, (700, 16))
    sizes = points.sum(axis=1)
    is_eligible = rng.random(700) < 0.8
    tree = CountTree(points, sizes)
    for point, size in zip(points[:50], sizes):
        may_match = meets_jaccard_threshold(
            np.minimum(points, point).sum(axis=1), sizes + size, threshold
        )
        candidates = tree.search(point, size, threshold, is_eligible)
        assert sorted(candidates) == np.flatnonzero(may_match & is_eligible).tolist()
        assert len(candidates) < 100


@pytest.mark.parametrize(
    ("words", "threshold", "fanout"), [(4, "0.85", 512), (1, "0.5", 2)]
)
def test_clusters_duplicates_edit_chains_and_edge_cases(
    documents, monkeypatch, words, threshold, fanout
):
    monkeypatch.setattr("changeflow.llm.parcels.MAX_FANOUT", fanout)
    monkeypatch.setattr("changeflow.llm.parcels.TEXT_BYTES_PER_BUCKET", 50_000)
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(10, 150)) for _ in range(25)]
    near_duplicates = [
        apply_random_edits(rng, text, edits)
        for text in originals
        for edits in (0, 1, 2, 3)
    ]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    short_texts = ["a b", "A\tB\n", "b a", "a b c", "É", "é", "x " * 9, "x " * 4, "a b"]
    texts = originals + near_duplicates + edit_chain + short_texts
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_texts()]
    clusters = cluster_similar_documents(documents(rows), words, float(threshold))
    assert_rows(
        clusters.select(*COLUMNS),
        brute_force.find_similarity_components(rows, words, threshold),
    )


def test_threshold_is_inclusive_and_one_row_per_cluster_is_marked_first(documents):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = [
        (1, make_text("a", 17)),
        (2, make_text("a", 20)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    clusters = cluster_similar_documents(
        documents([*rows, rows[0]]), shingle_words=1, threshold=0.85
    )
    assert_rows(
        clusters.select("doc_id", "component_id", "is_first"),
        [(1, 1, True), (1, 1, False), (2, 1, False), (3, 3, True), (4, 4, True)],
    )


def test_partitioned_neighbourhood_join_preserves_components(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_WEIGHT", 6_000)
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(18)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(8, 11))) for _ in range(300)]
    original = generate_text(rng, 40)
    texts += [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)]
    rows = list(enumerate(texts))
    expected = brute_force.find_similarity_components(rows, 1, "0.8")
    assert 20 < len({component for *_, component in expected[:300]}) < 280
    assert_rows(
        cluster_similar_documents(documents(rows), 1, 0.8).select(*COLUMNS), expected
    )


def test_large_sparse_neighbourhood_has_bounded_replication(documents, monkeypatch):
    replica_counts = []
    original_between_parts = jaccard_join._between_parts

    def count_replicas(members):
        tiles = original_between_parts(members)
        replica_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard_join, "PART_WEIGHT", 5_000)
    monkeypatch.setattr(jaccard_join, "_between_parts", count_replicas)
    # Adjacent texts share half their words: below the threshold, but all in one neighbourhood.
    texts = [" ".join(f"w{5 * n + offset}" for offset in range(10)) for n in range(800)]
    rows = list(
        enumerate(texts + [f"{text} extra{n}" for n, text in enumerate(texts[::4])])
    )
    expected = brute_force.find_similarity_components(rows, 1, "0.5")
    assert_rows(
        cluster_similar_documents(documents(rows), 1, 0.5).select(*COLUMNS), expected
    )
    assert len(texts) < replica_counts[0] < 4 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_texts(documents, rows):
    expected = [(doc_id, 0, doc_id) for doc_id, _ in rows]
    assert_rows(cluster_similar_documents(documents(rows)).select(*COLUMNS), expected)
