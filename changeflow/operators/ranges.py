"""Range maximum queries that avoid joining each range to every point it contains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    when,
)

from changeflow.operators.joins import join_null_safe


def range_max(
    ranges: DataFrame, points: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the maximum `value` among points with the same key and `low <= position < high`.

    Positions are non-negative integers. The rows of `ranges` must be distinct, and ranges with no
    points are dropped. As in a segment tree, points are pre-aggregated into aligned blocks of
    1, 2, 4, ... positions. Any range decomposes into at most two blocks of each size, so the work
    per row is logarithmic in the length of the key's longest range.
    """
    length = col("high") - col("low")
    ranges = ranges.filter(length > 0)

    max_lengths = ranges.groupBy(key).agg(F.max(length).alias("_longest"))
    block_maxima = (
        join_null_safe(points, max_lengths, [key], "inner")
        .withColumn("_level", _explode_levels(col("_longest")))
        .groupBy(key, "_level", _block_index(col("position")).alias("_block"))
        .agg(F.max("value").alias(output_col))
    )

    # Blocks `start` to `end - 1` are fully contained in the range. The next level covers aligned
    # pairs of them, which leaves at most the two boundary blocks for this level.
    start = -_block_index(-col("low"))
    end = _block_index(col("high"))
    boundary_blocks = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    range_blocks = (
        ranges.withColumn("_level", _explode_levels(length))
        .filter(start < end)
        .withColumn("_block", explode(boundary_blocks))
        .filter(col("_block").isNotNull())
    )
    joined = join_null_safe(
        range_blocks, block_maxima, [key, "_level", "_block"], "inner"
    )
    return joined.groupBy(*ranges.columns).agg(F.max(output_col).alias(output_col))


def _explode_levels(length: Column) -> Column:
    """Generate one row per level whose block size, 2**level, is at most `length`."""
    return explode(sequence(lit(0), F.length(F.bin(length)) - 1))


def _block_index(position: Column) -> Column:
    return call_function("shiftright", position, col("_level"))
