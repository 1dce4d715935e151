"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from changeflow.functions.predicates import all_not_null
from changeflow.sources.scratch import materialize

# 2**15 registers give a standard error of about 0.6%.
HLL_PRECISION = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Using COUNTERS_PER_SHARE / share counters keeps the count error under 8% of the threshold.
COUNTERS_PER_SHARE = 70
MERGE_GROUPS = 128


def rolling_distinct_counts(
    df: DataFrame, day: str, value_col: str, days: int
) -> DataFrame:
    """Estimate the daily (`on_day`) and rolling (`in_period`) distinct counts for days with data.

    The window covers the day and the preceding `days - 1` calendar days. One HyperLogLog sketch is
    built per day, and each window is a union of those sketches.
    """
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value_col), HLL_PRECISION)
    daily = df.filter(all_not_null(value_col)).groupBy(day).agg(sketch.alias("sketch"))
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(day, "age").alias(day))
        .agg(
            F.max(daily_estimate).alias("on_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("in_period"),
        )
        .filter(all_not_null("on_day"))
    )


def group_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact `count` and approximate quantiles, without interpolation."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary = df.groupBy(group_col).agg(
        count(value_col).alias("count"), estimates.alias("estimates")
    )
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select(group_col, "count", *quantile_columns)


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Find the keys whose estimated `count` is at least `share` of all rows, in one pass.

    Per-task sketches are merged in groups so that no single task receives them all, and the
    per-group estimates are then summed.
    """
    num_counters = lit(math.ceil(COUNTERS_PER_SHARE / share))
    top_k = call_function(
        "approx_top_k", to_json(struct(*keys)), num_counters, num_counters
    )
    groups = materialize(
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(top_k.alias("frequent"), count("*").alias("rows"))
    )
    return (
        groups.select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= share * groups.agg(F.sum("rows")).scalar())
        .select(from_json("item", df.select(*keys).schema).alias("key"), "count")
        .select("key.*", "count")
    )
