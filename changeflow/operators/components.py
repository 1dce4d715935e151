"""Connected components of a graph with integer node ids."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from changeflow.operators.joins import join_null_safe
from changeflow.operators.kernels import contract_edges
from changeflow.sources.scratch import ScratchTable, materialize

# Edges per partition. Well below the kernel's batch size, so a one-partition graph takes one pass.
EDGES_PER_SHARE = 500_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-isolated `node` to its `component`, identified by one of its member nodes.

    In each pass, every task contracts a bounded partition of edges to one root per local component.
    Roots that share a node form the next, smaller graph. Edges are range-partitioned because nearby
    ids tend to be connected. Roots are chosen at random, which shrinks even a long path by a
    constant factor per pass. No task needs to hold a whole component.
    """
    spark, parents_by_pass = edges.sparkSession, []
    with ScratchTable(spark) as graph_table, ScratchTable(spark) as roots_table:
        graph = graph_table.replace(_to_simple_graph(edges, src_col, dst_col))
        while (num_partitions := math.ceil(graph.count() / EDGES_PER_SHARE)) > 1:
            partitioned = graph.repartitionByRange(num_partitions, "low", "high")
            roots = roots_table.append(
                _contract_graph(partitioned, seed=len(parents_by_pass))
            )
            parents = roots.groupBy("node").agg(F.min("root").alias("component"))
            parents_by_pass.append(parents)
            linked_roots = join_null_safe(roots, parents, ["node"])
            graph = graph_table.replace(
                _to_simple_graph(linked_roots, "root", "component")
            )

        components = _contract_graph(graph.coalesce(1), seed=0).toDF(
            "node", "component"
        )
        for parents in reversed(parents_by_pass):
            merged = join_null_safe(
                parents, components.toDF("component", "outer"), ["component"]
            )
            components = merged.select(
                "node", coalesce("outer", "component").alias("component")
            )
        return materialize(components)


def _contract_graph(graph: DataFrame, seed: int) -> DataFrame:
    return graph.mapInArrow(
        partial(contract_edges, seed=seed), "node bigint, root bigint"
    )


def _to_simple_graph(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return undirected edges with duplicates and self-loops removed."""
    endpoints = col(src_col).cast("bigint"), col(dst_col).cast("bigint")
    pairs = edges.filter(endpoints[0] != endpoints[1]).select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return pairs.distinct()
