"""Test consistent hashing: load balance, clockwise probing and limited key reassignment."""

from bisect import bisect
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from changeflow.llm.sharding import assign_shards
from tests.llm.corpora import make_edge_case_texts
from tests.support.datasets import assert_rows


def get_node_loads(assignments):
    loads = Counter(row.shard for row in assignments)
    expected_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected_slots
    return loads


@pytest.mark.parametrize(("slack", "capacity"), [(0.0, 500), (0.1, 550)])
def test_clockwise_probing_skips_only_full_shards(spark, slack, capacity):
    keys = spark.range(3_000).withColumn("point", xxhash64("id"))
    assignments = assign_shards(
        keys, "id", shards=6, virtual_nodes=4, slack=slack
    ).collect()
    nodes = (
        spark.range(24).selectExpr("xxhash64(id div 4, id % 4)", "id div 4").collect()
    )
    node_hashes, node_shards = zip(*sorted(nodes))
    loads = get_node_loads(assignments)
    assert max(loads.values()) == capacity and any(row.hops for row in assignments)
    for row in assignments:
        start = bisect(node_hashes, row.point)
        *skipped, assigned = (
            node_shards[(start + hop) % 24] for hop in range(row.hops + 1)
        )
        assert assigned == row.shard and all(
            loads[shard] == capacity for shard in skipped
        )


def walk_ring(keys, nodes, capacities):
    """Assign keys to shards sequentially, with each pending key probing one node per round."""
    node_hashes, node_shards = zip(*sorted(nodes))
    pending, loads, hops = sorted(keys), Counter(), 0
    while pending:
        overflow = []
        for key_hash, key in pending:
            shard = node_shards[
                (bisect(node_hashes, key_hash) + hops) % len(node_hashes)
            ]
            if loads[shard] < capacities[shard]:
                yield key, shard, loads[shard], hops
                loads[shard] += 1
            else:
                overflow.append((key_hash, key))
        pending, hops = overflow, hops + 1


@pytest.mark.parametrize(
    ("slack", "capacities"), [(0.0, [167] * 4 + [166] * 2), (0.2, [200] * 6)]
)
def test_assignments_match_sequential_reference(table, spark, slack, capacities):
    keys = table(
        "id bigint", [*((n,) for n in range(660)), *[(7,)] * 330, *[(None,)] * 10]
    )
    hashed_keys = map(tuple, keys.select(xxhash64("id"), "id").collect())
    nodes = (
        spark.range(24).selectExpr("xxhash64(id div 4, id % 4)", "id div 4").collect()
    )
    assignments = assign_shards(keys, "id", shards=6, virtual_nodes=4, slack=slack)
    assert_rows(assignments, list(walk_ring(hashed_keys, nodes, capacities)))


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    def get_shard_map(num_rows, num_shards):
        return dict(
            assign_shards(spark.range(num_rows), "id", num_shards)
            .select("id", "shard")
            .collect()
        )

    before = get_shard_map(20_000, 24)
    for after in (get_shard_map(20_000, 25), get_shard_map(21_000, 24)):
        assert sum(after[key] != shard for key, shard in before.items()) < 0.12 * len(
            before
        )


def test_shards_stay_balanced_with_hot_key_and_edge_cases(documents):
    docs = documents(
        [*((n, "a") for n in range(200)), *[(7, "hot")] * 100, *make_edge_case_texts()]
    )
    assignments = assign_shards(docs.withColumn("shard", lit("stale")), "doc_id", 24)
    assert_rows(assignments.drop("shard", "slot", "hops"), docs)
    loads = get_node_loads(assignments.select("shard", "slot").collect())
    assert len(loads) == 24 and max(loads.values()) - min(loads.values()) == 1


@pytest.mark.parametrize("rows", [0, 5])
def test_fewer_rows_than_shards(spark, rows):
    assignments = assign_shards(spark.range(rows), "id", 24).collect()
    assert list(get_node_loads(assignments).values()) == [1] * rows
