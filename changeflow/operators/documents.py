"""Filter, project and aggregate collections of nested documents."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    struct,
    when,
)

from changeflow.functions.predicates import any_of, all_not_null
from changeflow.operators.ordering import number_rows


def run_filters(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Apply all filters in one scan, returning a row per document and matching `filter_name`."""
    names = array(*(when(condition, name) for name, condition in filters.items()))
    matched = df.filter(any_of(*filters.values()))
    exploded = matched.select(explode(names).alias("filter_name"), "*")
    return exploded.filter(all_not_null("filter_name"))


def project_include(
    df: DataFrame, paths: Sequence[str], keep_id: bool = True
) -> DataFrame:
    """Select the given fields, preserving their nesting, plus `_id` if `keep_id` is true."""
    return df.select(*_included_columns(["_id", *paths] if keep_id else paths, col))


def _included_columns(
    paths: Sequence[str], get_field: Callable[[str], Column]
) -> list[Column]:
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field[name].append(subpath)
    columns = []
    for name, subpaths in subpaths_by_field.items():
        value = get_field(name)
        if all(subpaths):
            value = when(
                value.isNotNull(), struct(*_included_columns(subpaths, value.getField))
            )
        columns.append(value.alias(name))
    return columns


def project_exclude(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Remove the given fields, at any depth."""
    for path in paths:
        name, _, subpath = path.partition(".")
        df = (
            df.withColumn(name, col(name).dropFields(subpath))
            if subpath
            else df.drop(name)
        )
    return df


def count_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with the `total` and the number of documents that meet each condition."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.agg(count("*").alias("total"), *counts)


def global_average(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Return the mean of a field, or no rows if the collection is empty."""
    summary = df.agg(avg(path).alias(output_col), count("*").alias("_documents"))
    return summary.filter(col("_documents") > 0).select(output_col)


def group_count(df: DataFrame, key: str, output_col: str = "count") -> DataFrame:
    """Count the documents per value of `key`, treating null as its own group."""
    return df.groupBy(key).agg(count("*").alias(output_col))


def group_count_sorted(df: DataFrame, key: str, output_col: str = "count") -> DataFrame:
    """Return `group_count` with a `sort_position`, ordered by descending count and then by key."""
    counts = group_count(df, key, output_col)
    return number_rows(counts, [desc(output_col), counts.columns[0]], "sort_position")
