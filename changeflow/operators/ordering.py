"""Global sorting, row numbering and pagination without a single-partition bottleneck.

Every `order` must define a total ordering, so end it with a unique tie-breaker column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from changeflow.sources.scratch import materialize

Order = Sequence[Column | str]

_RANGE = "_range"
# Spark's top-k plan collects up to this many rows from each partition into one task.
# Pages beyond this limit use distributed row numbering instead.
MAX_TOP_K_ROWS = 1_000


def number_rows(df: DataFrame, order: Order, output_col: str = "position") -> DataFrame:
    """Assign consecutive row numbers starting at 1.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_range_ids = _materialize_range_ids(
        partitioned.withColumn("_serial", monotonically_increasing_id())
    )
    offsets = (
        with_range_ids.groupBy(_RANGE)
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .select(
            _RANGE, (_sum_preceding_ranges("size") - col("first") + 1).alias("_shift")
        )
    )
    numbered = with_range_ids.join(broadcast(offsets), _RANGE)
    return numbered.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def running_totals(df: DataFrame, order: Order, totals: Mapping[str, str]) -> DataFrame:
    """Add inclusive cumulative sums. `totals` maps each output column to its input column."""
    with_range_ids = _materialize_range_ids(df.repartitionByRange(*order))
    offsets = (
        with_range_ids.groupBy(_RANGE)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            _RANGE,
            struct(*(_sum_preceding_ranges(n).alias(n) for n in totals)).alias(
                "_shift"
            ),
        )
    )
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col("_shift")[name] + zeroifnull(F.sum(column).over(running_window))
        for name, column in totals.items()
    }
    return (
        with_range_ids.join(broadcast(offsets), _RANGE)
        .withColumns(sums)
        .drop(_RANGE, "_shift")
    )


def _materialize_range_ids(partitioned: DataFrame) -> DataFrame:
    """Materialize each row's partition ID, since Spark resamples range boundaries on every run."""
    return materialize(partitioned.withColumn(_RANGE, spark_partition_id()))


def _sum_preceding_ranges(column: str) -> Column:
    """Sum `column` over the preceding ranges. Expects one row per shuffle partition."""
    preceding_window = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return zeroifnull(F.sum(column).over(preceding_window))


def page_rows(df: DataFrame, order: Order, size: int, skip: int = 0) -> DataFrame:
    """Return up to `size` rows after the first `skip`, with a 1-based `page_position`."""
    if skip + size <= MAX_TOP_K_ROWS:
        top_k = df.orderBy(*order).limit(skip + size)
        numbered = top_k.withColumn(
            "_position", row_number().over(Window.orderBy(*order))
        )
    else:
        numbered = number_rows(df, order, "_position")
    position = col("_position") - skip
    page = numbered.filter(position.between(1, size))
    return page.select(*df.columns, position.cast("int").alias("page_position"))


def skip_rows(df: DataFrame, key: str, count: int, order: Order = ()) -> DataFrame:
    """Drop the first `count` rows, ordered by `order` and then by the unique `key`.

    Using `offset` directly would move every remaining row to one partition.
    """
    order = [*order, key]
    if count > MAX_TOP_K_ROWS:
        numbered = number_rows(df, order, "_position")
        return numbered.filter(col("_position") > count).drop("_position")
    skipped_keys = df.orderBy(*order).limit(count).select(key)
    return df.join(broadcast(skipped_keys), key, "left_anti").select(*df.columns)
