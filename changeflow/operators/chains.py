"""Traverse chains of linked rows in a logarithmic number of passes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.sources.scratch import materialize


def follow_chains(
    links: DataFrame, sums: Sequence[str], finals: Sequence[str]
) -> DataFrame:
    """Return each row with the totals and final values of the chain that starts at it.

    `next_node` references the successor's `node` and is null at the end of a chain; `node` may be
    null on unreferenced rows. Chains may merge, but must not have cycles or dangling references.
    Columns in `sums` are summed along the chain and those in `finals` are taken from its last row.

    Each pass links a row to its successor's successor (pointer jumping), so a chain of a million
    links takes twenty passes. Fully resolved rows are not rewritten.
    """
    has_next = col("next_node").isNotNull()
    successor = col("_ahead")
    updates = {name: col(name) + successor[name] for name in sums}
    updates |= {name: successor[name] for name in ["next_node", *finals]}

    resolved, current = [], materialize(links)
    while not current.filter(has_next).isEmpty():
        successors = (
            union_by_name([*resolved, current])
            .filter(col("node").isNotNull())
            .select(col("node").alias("next_node"), struct(*updates).alias("_ahead"))
        )
        resolved.append(current.filter(~has_next))
        joined = join_null_safe(
            current.filter(has_next), successors, ["next_node"], "inner"
        )
        current = materialize(joined.withColumns(updates).drop("_ahead"))
    return union_by_name([*resolved, current]).drop("next_node")
