"""Skew-tolerant joins and key lookups."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    assert_true,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from changeflow.functions.predicates import all_of, all_not_null
from changeflow.functions.text import concat_text

FOUND = "ok"
NO_DATA_FOUND = "no_data_found"
TOO_MANY_ROWS = "too_many_rows"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `left` to `right` using null-safe equality. `right` should have one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which an aggregation on the join key prevents. The null-safe comparison hashes
    differently, so `right` gets its own shuffle and skewed partitions can always be split.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = all_of(
        *(col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, where: Column | None = None
) -> DataFrame:
    """Inner join `df` to `lookup_df` on `key`, optionally filtering the result by `where`.

    Spark broadcasts the lookup table if its measured size is small, and shuffles it otherwise.
    """
    joined = df.join(lookup_df, key)
    return joined if where is None else joined.filter(where)


def lookup_exact(
    table: DataFrame,
    keys_df: DataFrame,
    key: str,
    columns: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Look up each distinct non-null key in `keys_df`, expecting exactly one match per key.

    Returns the key, its number of `matches`, a `status` and, where exactly one row matched, that
    row's `columns`. With `strict`, a missing or ambiguous key fails the query instead.
    """
    matches_by_key = table.groupBy(key).agg(
        count("*").alias("matches"), any_value(struct(*columns)).alias("_row")
    )
    match_count = coalesce("matches", lit(0))
    status = (
        when(match_count == 1, FOUND)
        .when(match_count == 0, NO_DATA_FOUND)
        .otherwise(TOO_MANY_ROWS)
    )
    joined = (
        keys_df.select(key)
        .filter(all_not_null(key))
        .distinct()
        .join(matches_by_key, key, "left")
    )
    if strict:
        error_message = concat_text(status, f" for {key} ", col(key))
        joined = joined.filter(assert_true(match_count == 1, error_message).isNull())
    return joined.select(
        key,
        match_count.alias("matches"),
        status.alias("status"),
        *(when(match_count == 1, col("_row")[name]).alias(name) for name in columns),
    )
