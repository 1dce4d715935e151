"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes are hashed onto one ring. Each key is assigned to the next node
clockwise whose shard has capacity. Once Spark sorts the ring, all keys between two nodes share a
probe sequence, so overflow is reassigned by key range rather than row by row. Every step uses
built-in Spark functions.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from changeflow.llm.tables import store
from changeflow.operators.joins import union_by_name
from changeflow.operators.ordering import number_rows
from changeflow.sources.scratch import ScratchTable

# Limits the size of broadcast and globally sorted tables, which have a few rows per virtual node.
MAX_RING_NODES = 1 << 19


def assign_shards(
    df: DataFrame, key: str, shards: int, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Add each row's `shard`, its consecutive `slot` in the shard, and its `hops` past full shards.

    No shard gets more than `1 + slack` times the mean row count, rounded up. With zero slack, row
    counts differ by at most one. With positive slack, fewer rows move when rows or shards are added.

    Null is a valid key. Rows with the same key, including duplicate rows, each get their own slot
    and overflow like any other row. Existing `shard`, `slot` and `hops` columns are replaced, and
    empty input returns an empty result. All columns are shuffled, so pass only those needed.
    """
    node_count = shards * virtual_nodes
    if min(shards, virtual_nodes) < 1 or node_count > MAX_RING_NODES or slack < 0:
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} nodes, and a slack of 0 or more."
        )
    ring = _build_hash_ring(df, key, shards, virtual_nodes)
    ring_size = ring.count()
    is_node = col("owner").isNotNull()
    nodes = store(
        ring.filter(is_node)
        .select("place", col("owner").cast("int").alias("shard"))
        .withColumn("node", row_number().over(Window.orderBy("place")) - 1)
        .withColumn("capacity", _shard_capacity(ring_size - node_count, shards, slack))
    )
    shard_ranges = _assign_ranges_to_shards(
        _compute_key_ranges(nodes, node_count, ring_size), nodes, node_count
    )

    # Bin positions by roughly the mean key range length to turn the range join into an equi-join.
    bin_size = math.ceil(ring_size / node_count)
    position = col("place")
    first = col("first")
    last = col("first") + col("size") - 1
    bins = explode(sequence(floor(first / bin_size), floor(last / bin_size)))
    return (
        ring.filter(~is_node)
        .withColumn("cell", floor(position / bin_size))
        .join(broadcast(shard_ranges.withColumn("cell", bins)), "cell")
        .filter(position.between(first, last))
        .withColumn("slot", col("first_slot") + position - first)
        .select("row.*", "shard", "slot", "hops")
    )


def _build_hash_ring(
    df: DataFrame, key: str, shards: int, virtual_nodes: int
) -> DataFrame:
    """Return every `row` and virtual node `owner`, with its 1-based ring position as `place`."""
    keys = df.select(
        xxhash64(key).alias("point"),
        struct("*").dropFields("shard", "slot", "hops").alias("row"),
        monotonically_increasing_id().alias("serial"),
    )
    owner = floor(col("id") / virtual_nodes)
    replica = col("id") % virtual_nodes
    nodes = df.sparkSession.range(shards * virtual_nodes).select(
        xxhash64(owner, replica).alias("point"), owner.alias("owner")
    )
    ring = store(union_by_name([keys, nodes]))
    ring = ring.withColumn("content", xxhash64(col("row").cast("string")))
    return number_rows(ring, ["point", "content", "serial", "owner"], "place")


def _shard_capacity(row_count: int, shards: int, slack: float) -> Column:
    """Return the maximum row count for each `shard`."""
    if slack:
        return lit(math.ceil((1 + Fraction(str(slack))) * row_count / shards))
    return row_count // shards + (col("shard") < row_count % shards).cast("bigint")


def _compute_key_ranges(nodes: DataFrame, node_count: int, ring_size: int) -> DataFrame:
    """Return the `first` position and `size` of the key range preceding each `node`.

    Keys after the last node wrap around to the first node, which is repeated at index `node_count`.
    """
    wraparound_cols = lit(node_count).alias("node"), lit(ring_size + 1).alias("place")
    boundaries = nodes.select("node", "place").union(
        nodes.filter(col("node") == 0).select(*wraparound_cols)
    )
    first = lag("place", default=0).over(Window.orderBy("node")) + 1
    key_ranges = boundaries.select(
        "node", first.alias("first"), (col("place") - first).alias("size")
    )
    return key_ranges.filter(col("size") > 0)


def _assign_ranges_to_shards(
    key_ranges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Split the key ranges into subranges, each with a `shard`, `first_slot` and `hops`.

    Any iteration that leaves keys unassigned fills at least one shard, so the shard count bounds
    the number of iterations. With hashed keys, each one fills about half of the remaining shards.
    """
    scratch_table = ScratchTable(key_ranges.sparkSession)
    is_pending = col("shard").isNull()
    shard_ranges = key_ranges.withColumn("shard", lit(None).cast("int"))
    while True:
        assigned = shard_ranges.filter(~is_pending)
        pending = shard_ranges.filter(is_pending)
        new_ranges = _fill_shards(
            _route_to_next_node(
                pending, _nodes_with_capacity(nodes, assigned), node_count
            )
        )
        shard_ranges = scratch_table.replace(union_by_name([assigned, new_ranges]))
        if shard_ranges.filter(is_pending).isEmpty():
            return shard_ranges


def _nodes_with_capacity(nodes: DataFrame, assigned_ranges: DataFrame) -> DataFrame:
    """Return the nodes whose shards have remaining capacity, with the shard's current `load`."""
    shard_loads = assigned_ranges.groupBy("shard").agg(F.sum("size").alias("load"))
    nodes_with_load = nodes.join(broadcast(shard_loads), "shard", "left").fillna(
        {"load": 0}
    )
    return nodes_with_load.filter(col("load") < col("capacity"))


def _route_to_next_node(
    pending_ranges: DataFrame, available_nodes: DataFrame, node_count: int
) -> DataFrame:
    """Set each pending range's `stop` to the next available node clockwise.

    Nodes are repeated at an offset of `node_count` to handle wraparound.
    """
    unrolled_index = explode(array("node", col("node") + node_count))
    target = struct("node", "shard", "load", "capacity").alias("stop")
    targets = available_nodes.withColumn("node", unrolled_index).select("node", target)
    next_node = F.min("stop").over(Window.orderBy(desc("node")))
    return (
        union_by_name([pending_ranges, targets])
        .withColumn("stop", next_node)
        .filter(col("first").isNotNull())
    )


def _fill_shards(routed_ranges: DataFrame) -> DataFrame:
    """Fill each shard, fewest hops first. Overflow is returned as ranges with a null `shard`."""
    size = col("size")
    hops = col("stop.node") - col("node")
    shard_window = Window.partitionBy("stop.shard").orderBy(hops, "first")
    remaining_capacity = greatest(col("stop.capacity") - col("first_slot"), lit(0))
    assigned_size = least(size, remaining_capacity)
    assigned = struct("first", assigned_size.alias("size"), "stop.shard")
    overflow = struct(
        (col("first") + assigned_size).alias("first"),
        (size - assigned_size).alias("size"),
        lit(None).cast("int").alias("shard"),
    )
    return (
        routed_ranges.withColumn(
            "first_slot", col("stop.load") + F.sum(size).over(shard_window) - size
        )
        .select(
            "node", "first_slot", hops.alias("hops"), inline(array(assigned, overflow))
        )
        .filter(size > 0)
    )
