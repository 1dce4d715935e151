"""Skew handling: range-partition each hot key's history into slices that each fit in one task.

Random salting would break the ordering that sessions, transactions and balances depend on, so
rows are salted by sort position instead. Sampling identifies the hot keys and picks evenly spaced
slice boundaries. The sample only affects load balancing; any boundaries give the same results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from changeflow.operators.joins import join_null_safe
from changeflow.sources.scratch import materialize

SLICE, TASK = "_slice", "_task"
# Each key's slices are numbered in ascending order, ending at this value.
LAST_SLICE = 0

MIN_SLICE_ROWS_SETTING = "spark.changeflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Slicing adds a few passes over the data. That always pays off for a key that fills two slices
# and holds at least this fraction of all rows.
HOT_KEY_SHARE = 1 / 6

SAMPLES_PER_SLICE = 64
# Caps the sample size, the number of boundaries and all per-slice state, regardless of input size.
MAX_SLICES = 2**16


class SliceGranularity(NamedTuple):
    """Settings for slice size and the hot key threshold.

    `per_partition` is the number of slices per average shuffle partition, and `min_rows_factor`
    scales the minimum slice size. A key with `hot_slices` times that minimum is hot regardless of
    its share of all rows.
    """

    per_partition: int
    min_rows_factor: int
    hot_slices: int


FINE = SliceGranularity(per_partition=4, min_rows_factor=1, hot_slices=20)
# For workloads where each additional slice requires another step.
COARSE = SliceGranularity(per_partition=1, min_rows_factor=10, hot_slices=2)


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for the hot keys, stored as one sorted `_cuts` array per key."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows of non-skewed keys and rows of hot keys with their slice number.

        Hot rows are deduplicated and materialized. No boundary can separate duplicates of a row,
        so they are dropped before the shuffle that would send them all to one task.
        """
        boundaries_df = broadcast(self.cuts)
        hot_df = self._number_slices(
            join_null_safe(df, boundaries_df, self.keys, "inner")
        )
        return join_null_safe(df, boundaries_df, self.keys, "left_anti"), materialize(
            hot_df.distinct()
        )

    def _number_slices(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice number by binary search over its key's boundaries.

        Each step is a plain projection, which is compiled together with the join and reads the
        array in place. A higher-order function would make Spark copy the array into every row.
        """
        df = df.withColumn(SLICE, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe_index = col(SLICE) + 2**bit
            reaches_boundary = try_element_at("_cuts", probe_index) <= struct(
                *self.order
            )
            df = df.withColumn(
                SLICE, when(reaches_boundary, probe_index).otherwise(col(SLICE))
            )
        return df.withColumn(SLICE, col(SLICE) - size("_cuts") + LAST_SLICE).drop(
            "_cuts"
        )


def min_slice_rows(spark: SparkSession, granularity: SliceGranularity) -> int:
    """Return the minimum rows per slice. Inputs of up to twice this size are never sliced."""
    setting = spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    return int(setting) * granularity.min_rows_factor


def find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    granularity: SliceGranularity = FINE,
) -> SliceBoundaries | None:
    """Return slice boundaries for the hot keys in `df`, or None if there are no hot keys."""
    min_rows = min_slice_rows(df.sparkSession, granularity)
    row_count = df.count()
    if row_count <= 2 * min_rows:
        return None

    num_slices = min(granularity.per_partition * _shuffle_partitions(df), MAX_SLICES)
    rows_per_slice = max(min_rows, row_count // num_slices)
    hot_threshold = max(
        2 * rows_per_slice,
        min(HOT_KEY_SHARE * row_count, granularity.hot_slices * min_rows),
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    fraction = samples_per_slice / rows_per_slice

    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries_df = materialize(
        df.select(*keys, *order)
        .sample(fraction, seed=0)
        .withColumns(
            {"_rank": rank, "_sampled": count("*").over(Window.partitionBy(*keys))}
        )
        .filter(
            (col("_sampled") >= fraction * hot_threshold)
            & (col("_rank") % samples_per_slice == 0)
        )
        .groupBy(*keys)
        .agg(sort_array(collect_set(struct(*order))).alias("_cuts"))
    )
    max_boundaries = boundaries_df.agg(F.max(size("_cuts"))).first()[0]
    return (
        SliceBoundaries(keys, order, boundaries_df, max_boundaries)
        if max_boundaries
        else None
    )


def repartition_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distribute each key's slices across partitions round-robin to avoid hash collisions.

    A window whose partition keys include the added `TASK` column needs no further shuffle.
    """
    num_partitions = _shuffle_partitions(df)
    partition_id = pmod(
        pmod(F.hash(*keys), num_partitions) + col(SLICE), num_partitions
    )
    return df.withColumn(TASK, partition_id).repartitionById(num_partitions, TASK)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
