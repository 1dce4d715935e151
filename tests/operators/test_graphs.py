"""Test chain traversal, connected components and range maximum queries on worst-case inputs."""

import random
from collections import defaultdict

import pytest

from changeflow.operators.chains import follow_chains
from changeflow.operators.components import connected_components
from changeflow.operators.ranges import range_max
from tests.support import models
from tests.support.datasets import assert_rows


def test_follows_long_and_merging_chains_to_terminal_nodes(table):
    length = 200
    chain = [
        (n, n + 1 if n < length else None, 1, f"at {n}") for n in range(1, length + 1)
    ]
    branches = [(None, 150, 10, "branch"), (None, None, 7, "alone")]
    links = table(
        "node bigint, next_node bigint, steps bigint, end string", chain + branches
    )

    expected = [(n, length - n + 1, f"at {length}") for n in range(1, length + 1)]
    expected += [(None, 61, f"at {length}"), (None, 7, "alone")]
    assert_rows(follow_chains(links, sums=["steps"], finals=["end"]), expected)


@pytest.mark.parametrize("share", [40, 1_000])
def test_connected_components_on_random_path_star_and_edge_cases(
    table, monkeypatch, share
):
    monkeypatch.setattr("changeflow.operators.components.EDGES_PER_SHARE", share)
    path = random.Random(2).sample(range(-500, 500), 400)
    edges = list(zip(path, path[1:])) + [(1_000, leaf) for leaf in range(1_001, 1_300)]
    edges += [
        (-(2**63), 2**63 - 1),
        (2**63 - 1, -(2**63)),
        (7_000, 7_000),
        (7_001, None),
    ]

    members = defaultdict(set)
    components = connected_components(table("a bigint, b bigint", edges), "a", "b")
    for node, component in components.collect():
        members[component].add(node)

    actual = {
        (node, min(group), len(group)) for group in members.values() for node in group
    }
    nodes = {node for edge in edges for node in edge} - {None}
    assert actual == {row for row in models.linked_groups(nodes, edges) if row[2] > 1}
    assert all(component in group for component, group in members.items())


@pytest.mark.parametrize("size", [1, 37])
def test_range_max_over_all_ranges(table, size):
    values = {key: random.Random(key).sample(range(1_000), size) for key in (1, 2)}
    points = [
        (key, position, value)
        for key in values
        for position, value in enumerate(values[key])
    ]
    ranges = [
        (key, low, high)
        for key in values
        for high in range(size + 1)
        for low in range(high + 1)
    ]

    result_df = range_max(
        table("key bigint, low bigint, high bigint", ranges),
        table("key bigint, position bigint, value bigint", points),
        "key",
        "largest",
    )
    assert_rows(
        result_df,
        [
            (k, low, high, max(values[k][low:high]))
            for k, low, high in ranges
            if low < high
        ],
    )
