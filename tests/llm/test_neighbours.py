"""Test multi-probe LSH search against brute-force inner product search."""

import math
from itertools import islice

import numpy as np
import pytest

from changeflow.llm import neighbours
from changeflow.llm.multiprobe import HashFamily, generate_perturbation_sets
from changeflow.llm.neighbours import exact_neighbours, nearest_neighbours
from tests.llm.corpora import with_clashing_columns
from tests.support.datasets import assert_rows


@pytest.fixture
def embeddings(table):
    return lambda rows: with_clashing_columns(
        table("vec_id bigint, embedding array<float>", rows)
    )


def test_perturbation_sets_are_distinct_and_never_cross_both_slot_boundaries():
    perturbation_sets = list(generate_perturbation_sets(3))
    assert len(set(perturbation_sets)) == len(perturbation_sets) == 3**3
    assert list(islice(generate_perturbation_sets(10), 4)) == [(), (0,), (1,), (0, 1)]


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(500, 16))
    family = HashFamily.draw(tables=8, hashes=10, dimensions=16, width=3.0)
    keys = family.keys(queries + rng.normal(0, 0.25, queries.shape))
    hit_rates = (family.probe_keys(queries) == keys[:, :, None]).mean(axis=(0, 1))
    group_rates = [group.mean() for group in np.split(hit_rates, [1, 4, 16, 64])]
    assert group_rates == sorted(group_rates, reverse=True) and group_rates[-1] > 0


def test_scored_pairs_scale_linearly_with_cluster_count(spark, embeddings, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_CELL", 64 * 1_000)
    rng, pair_counts = np.random.default_rng(1), []
    for num_clusters in (50, 200):
        vectors = rng.normal(
            np.repeat(rng.normal(size=(num_clusters, 32)), 64, axis=0), 0.15
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = embeddings(list(enumerate(vectors.tolist())))
        scored_pairs = spark.sparkContext.accumulator(0)
        results = nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), scored_pairs=scored_pairs
        )
        exact_top_k = np.argsort(-vectors[::20] @ vectors.T)[:, 1:21]
        hits = [
            row.vec_id in exact_top_k[row.query_id // 20] for row in results.collect()
        ]
        assert len(hits) == exact_top_k.size and np.mean(hits) >= 0.9
        pair_counts.append(scored_pairs.value)
    assert 3 < pair_counts[1] / pair_counts[0] < 5
    assert pair_counts[1] < 0.03 * len(exact_top_k) * len(vectors)


def test_only_queries_with_too_few_candidates_probe_further(
    spark, embeddings, monkeypatch
):
    family = HashFamily.draw(tables=2, hashes=2, dimensions=3, width=1e-6)
    monkeypatch.setattr(neighbours, "fit_family", lambda *_: family)
    df = embeddings([*((n, [1.0, 0.0]) for n in range(9)), (9, [0.0, 1.0])])
    scored_pairs = spark.sparkContext.accumulator(0)
    results = nearest_neighbours(
        df, df.filter("vec_id IN (1, 9)"), k=2, scored_pairs=scored_pairs
    )
    assert_rows(results.select("query_id", "vec_id"), [(1, 0), (1, 2), (9, 0), (9, 1)])
    assert scored_pairs.value == 2 * (3 + 1) + 4


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "a third are copies"])
def test_recall_ranking_and_exact_scores(embeddings, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_CELL", 64 * 4_000)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (6_000, 1))
    elif shape == "a third are copies":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = embeddings(list(enumerate(vectors.tolist())))
    results = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), tuning_queries=100)
    results = results.orderBy("query_id", "rank").collect()

    hits = 0
    assert len(results) == 300 * 20
    for query_id in range(0, 6_000, 20):
        top_k = results[query_id : query_id + 20]
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert [(row.query_id, row.rank) for row in top_k] == [
            (query_id, n + 1) for n in range(20)
        ]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert all(
            math.isclose(row.score, exact_scores[row.vec_id], rel_tol=1e-12)
            for row in top_k
        )
        hits += len(
            {row.vec_id for row in top_k}
            & set(np.argsort(-exact_scores, kind="stable")[:20])
        )
    assert hits / len(results) >= 0.9


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_edge_case_rows_across_multiple_cells(embeddings, monkeypatch, search):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_CELL", 64 * 2)
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    df = embeddings([*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)])
    assert_rows(
        search(df, df),
        [
            *[(1, 1, 2, 2.0), (1, 2, 3, 2.0)],
            *[(2, 1, 3, 4.0), (2, 2, 1, 2.0)],
            *[(3, 1, 2, 4.0), (3, 2, 1, 2.0)],
        ],
    )


def test_empty_inputs(embeddings):
    single_row_df = embeddings([(1, [1.0])])
    assert nearest_neighbours(embeddings([]), single_row_df).isEmpty()
    assert nearest_neighbours(single_row_df, embeddings([])).isEmpty()
