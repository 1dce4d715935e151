"""Parallel execution of sequential, stateful folds with exact results.

Window functions cannot express a result that depends on all previous results. Instead, entries are
partitioned into independent *fold groups*, and each group is folded in `seq` order within a task.
A group too large for one task is split into slices. Slices are folded sequentially, once each, and
their state is forwarded as input entries to the later slices that need it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.types import StructType

from changeflow.functions.predicates import all_not_null
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.slicing import LAST_SLICE, SLICE
from changeflow.sources.scratch import ScratchTable

FOLD_GROUP = "_book"
SLICE_KEYS = [FOLD_GROUP, SLICE]

_NEXT_SLICE = "_next_slice"

Transform = Callable[[DataFrame], DataFrame]


def fold_cells(
    entries: DataFrame, kernel: Callable, added_columns_ddl: str
) -> DataFrame:
    """Stream each fold group or slice through `kernel` in `seq` order, nulls first."""
    if SLICE not in entries.columns:
        entries = entries.withColumn(SLICE, lit(LAST_SLICE))
    entries = entries.select(
        *SLICE_KEYS, *(name for name in entries.columns if name not in SLICE_KEYS)
    )
    schema = StructType([*entries.schema, *StructType.fromDDL(added_columns_ddl)])
    return (
        entries.repartition(*SLICE_KEYS)
        .sortWithinPartitions(*SLICE_KEYS, "seq")
        .mapInArrow(kernel, schema)
    )


def fold_slices(
    entries: DataFrame, state_refs: DataFrame, fold: Transform, extract_state: Transform
) -> DataFrame:
    """Fold groups in parallel, one slice at a time. Each step reads and writes only its own slice.

    `state_refs` has one row per state access, with the `SLICE_KEYS` and the columns that form the
    state key, such as an account ID. `extract_state` reduces a folded slice to one entry per state
    key, which is routed directly to the next slice that references that key.
    """
    spark = entries.sparkSession
    state_keys = [name for name in state_refs.columns if name != SLICE]
    next_slice = lead(SLICE).over(Window.partitionBy(*state_keys).orderBy(SLICE))
    routes = (
        state_refs.distinct()
        .withColumn(_NEXT_SLICE, next_slice)
        .filter(all_not_null(_NEXT_SLICE))
    )

    results = ScratchTable(spark)
    with ScratchTable(spark) as inputs, ScratchTable(spark) as state_table:
        entries, routes = (
            inputs.append(df, partition_by=[SLICE]) for df in (entries, routes)
        )
        state_table.append(entries.limit(0))
        for slice_id in range(entries.agg(F.min(SLICE)).first()[0], LAST_SLICE + 1):
            is_current = col(SLICE) == slice_id
            folded = results.append(
                fold(union_by_name([entries, state_table.read()]).filter(is_current))
            )
            if slice_id < LAST_SLICE:
                routed_state = join_null_safe(
                    extract_state(folded),
                    routes.filter(is_current),
                    state_keys,
                    "inner",
                )
                forwarded_state = routed_state.withColumn(SLICE, col(_NEXT_SLICE)).drop(
                    _NEXT_SLICE
                )
                state_table.append(forwarded_state.sortWithinPartitions(SLICE))
    return results.read()
