"""Skew-tolerant running aggregates over each key's ordered history.

A window function processes all rows of a key in one task. `Timeline` does that only for non-skewed
keys. Hot keys are split into slices, each slice gets its own window, and one summary row per slice
propagates the aggregate across slice boundaries. Chained scans share a single shuffle.

    Timeline.of(events, keys=["actor"], order=["ts", "seq"])
        .look_back(previous_event=nearest(F.col("event")))
        .rows()
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from changeflow.operators.joins import join_null_safe
from changeflow.operators.slicing import (
    SLICE,
    TASK,
    find_slice_boundaries,
    repartition_slices,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge_near_and_far: Callable[[Column, Column], Column]
    if_empty: int | None = None
    depends_on_order: bool = False

    def over(self, window: WindowSpec) -> Column:
        return coalesce(self.aggregate(self.value).over(window), lit(self.if_empty))


def nearest(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the non-null value closest to the current row."""
    return RunningAggregate(
        value, partial(last, ignorenulls=True), coalesce, depends_on_order=True
    )


def total(value: Column) -> RunningAggregate:
    """Build a running sum that defaults to 0 when there are no values."""
    return RunningAggregate(value, F.sum, operator.add, if_empty=0)


def smallest(value: Column) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(value, F.min, least)


def largest(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending order within each key. Null keys are valid, and nulls sort first."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    slices_are_spread: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a deduplicated timeline. Distinct rows with the same key must differ in `order`.

        Hot key detection reads `df` more than once, so materialize an expensive input first.
        """
        boundaries = find_slice_boundaries(df, keys, order)
        unsliced_df, sliced_df = (
            (df, None) if boundaries is None else boundaries.split(df)
        )
        return cls(keys, order, unsliced_df.repartition(*keys).distinct(), sliced_df)

    def look_back(
        self, by: Sequence[str] = (), **columns: RunningAggregate
    ) -> "Timeline":
        """Add aggregates over preceding rows, partitioned by the key and any `by` columns."""
        return self._scan(columns, by, ahead=False)

    def look_ahead(
        self, by: Sequence[str] = (), **columns: RunningAggregate
    ) -> "Timeline":
        """Add aggregates over following rows, partitioned by the key and any `by` columns."""
        return self._scan(columns, by, ahead=True)

    def rows(self) -> DataFrame:
        """Return the rows of all keys, including the aggregate columns added by the scans."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(SLICE, TASK))

    def _scan(
        self, columns: Mapping[str, RunningAggregate], by: Sequence[str], ahead: bool
    ) -> "Timeline":
        window = _one_sided_window([*self.keys, *by], self.order, ahead)
        agg_cols = {name: agg.over(window) for name, agg in columns.items()}
        scanned = replace(self, whole=self.whole.withColumns(agg_cols))
        if self.sliced is None:
            return scanned
        sliced_df = self._scan_slices(columns, by, ahead)
        return replace(scanned, sliced=sliced_df, slices_are_spread=not by)

    def _scan_slices(
        self, columns: Mapping[str, RunningAggregate], by: Sequence[str], ahead: bool
    ) -> DataFrame:
        """Merge in-slice aggregates (near) with those of preceding or following slices (far)."""
        slice_keys = [*self.keys, *by, SLICE]
        df = self.sliced
        if not self.slices_are_spread:
            df = repartition_slices(df, self.keys)
        slice_window = _one_sided_window([TASK, *slice_keys], self.order, ahead)
        in_slice_cols = {name: agg.over(slice_window) for name, agg in columns.items()}
        merged_cols = {
            name: agg.merge_near_and_far(col(name), col("_far")[name])
            for name, agg in columns.items()
        }
        # Safe to broadcast without `by`: there is one row per slice, and the slice count is capped.
        carry_df = self._beyond_each_slice(columns, [*self.keys, *by], ahead)
        carry_df = carry_df.hint("shuffle_hash") if by else broadcast(carry_df)
        return (
            join_null_safe(df.withColumns(in_slice_cols), carry_df, slice_keys)
            .withColumns(merged_cols)
            .drop("_far")
        )

    def _beyond_each_slice(
        self,
        columns: Mapping[str, RunningAggregate],
        group_keys: Sequence[str],
        ahead: bool,
    ) -> DataFrame:
        cross_slice_window = _one_sided_window(group_keys, [SLICE], ahead)
        summary_cols, carry_cols = [], []
        for name, agg in columns.items():
            summary_cols.append(self._slice_summary(agg, ahead).alias(name))
            carry_cols.append(
                replace(agg, value=col(name)).over(cross_slice_window).alias(name)
            )
        summary_df = self.sliced.groupBy(*group_keys, SLICE).agg(*summary_cols)
        return summary_df.select(*group_keys, SLICE, struct(*carry_cols).alias("_far"))

    def _slice_summary(self, agg: RunningAggregate, ahead: bool) -> Column:
        if not agg.depends_on_order:
            return agg.aggregate(agg.value)
        sort_key = when(agg.value.isNotNull(), struct(*self.order))
        return (min_by if ahead else max_by)(agg.value, sort_key)


def _one_sided_window(
    partition_keys: Sequence[str], order: Sequence[str], ahead: bool
) -> WindowSpec:
    """Build a window over all preceding rows, or all following rows if `ahead` is set.

    Following rows are handled by reversing the sort order, since Spark evaluates an unbounded
    following frame in quadratic time.
    """
    sort_cols = [desc(name) if ahead else asc(name) for name in order]
    window = Window.partitionBy(*partition_keys).orderBy(*sort_cols)
    return window.rowsBetween(Window.unboundedPreceding, -1)
