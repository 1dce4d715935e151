"""Update and delete operators. Each returns a new snapshot without modifying its input.

Nested fields use dot notation, as in `scores.math`. Rows whose condition is null are unchanged.
Single-document variants act on the first match, sorted by `order` and then by the unique `key`.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when, zeroifnull
from pyspark.sql.types import StructType

from changeflow.functions.numbers import round_to_type
from changeflow.functions.predicates import is_false_or_null
from changeflow.operators.ordering import Order


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Assign column expressions or literals to field paths in rows matching `condition`.

    The condition and values are evaluated against the original row. Existing fields keep their
    type and precision. Missing fields and parent structs are created, and are null in other rows.
    """
    values = {path: lit(value) for path, value in assignments.items()}
    current = {name: col(name) for name in df.columns}
    updated = _updated_fields(current, df.schema, values, condition)
    metadata = {field.name: field.metadata for field in df.schema}
    return df.select(
        *(c.alias(name, metadata=metadata.get(name)) for name, c in updated.items())
    )


def _updated_fields(
    current: Mapping[str, Column],
    schema: StructType,
    assignments: Mapping[str, Column],
    condition: Column,
) -> dict[str, Column]:
    """Apply assignments recursively and return all fields at the current nesting level."""
    fields = dict(current)
    nested_assignments = defaultdict(dict)
    for path, value in assignments.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested_assignments[name][subpath] = value
        elif name in current:
            cast_value = round_to_type(value, schema[name].dataType)
            fields[name] = when(condition, cast_value).otherwise(current[name])
        else:
            fields[name] = when(condition, value)

    for name, child_assignments in nested_assignments.items():
        if name in assignments:
            raise ValueError(f"Cannot assign both {name!r} and a field inside it.")
        child_schema = schema[name].dataType if name in current else StructType()
        child_fields = {field: current[name][field] for field in child_schema.names}
        child_fields = _updated_fields(
            child_fields, child_schema, child_assignments, condition
        )
        exists = condition | current[name].isNotNull() if name in current else condition
        fields[name] = when(
            exists, struct(*(c.alias(field) for field, c in child_fields.items()))
        )
    return fields


def increment_where(
    df: DataFrame, condition: Column, deltas: Mapping[str, Any]
) -> DataFrame:
    """Increment numeric fields in rows matching `condition`. Missing or null fields start at 0."""
    assignments = {
        path: zeroifnull(path) + delta if _has_path(df.schema, path) else delta
        for path, delta in deltas.items()
    }
    return update_where(df, condition, assignments)


def _has_path(schema: StructType, path: str) -> bool:
    name, _, subpath = path.partition(".")
    return name in schema.names and (
        not subpath or _has_path(schema[name].dataType, subpath)
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows matching `condition`, keeping those where it is false or null."""
    return df.filter(is_false_or_null(condition))


def first_match(
    df: DataFrame, condition: Column, key: str = "_id", order: Order = ()
) -> Column:
    """Return a predicate that selects only the first matching row, if any.

    The row's key is collected eagerly so that all results derived from the predicate refer to the
    same row, even if it no longer matches `condition` after an update.
    """
    row = df.filter(condition).orderBy(*order, key).select(key).first()
    return lit(False) if row is None else col(key) == row[key]


def find_one(
    df: DataFrame, condition: Column, key: str = "_id", order: Order = ()
) -> DataFrame:
    """Return the first matching document, or an empty DataFrame if there is no match."""
    return df.filter(condition).orderBy(*order, key).limit(1)


def update_one(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Any],
    key: str = "_id",
    order: Order = (),
) -> DataFrame:
    """Apply `update_where` to the first matching row only."""
    return update_where(df, first_match(df, condition, key, order), assignments)


def increment_one(
    df: DataFrame,
    condition: Column,
    deltas: Mapping[str, Any],
    key: str = "_id",
    order: Order = (),
) -> DataFrame:
    """Apply `increment_where` to the first matching row only."""
    return increment_where(df, first_match(df, condition, key, order), deltas)


def delete_one(
    df: DataFrame, condition: Column, key: str = "_id", order: Order = ()
) -> DataFrame:
    """Delete the first matching row."""
    return delete_where(df, first_match(df, condition, key, order))


def find_one_and_update(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Any],
    key: str = "_id",
    order: Order = (),
    return_new: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the new snapshot and the updated document (the original if `return_new` is false)."""
    is_target = first_match(df, condition, key, order)
    document = df.filter(is_target)
    if return_new:
        document = update_where(document, is_target, assignments)
    return update_where(df, is_target, assignments), document


def find_one_and_delete(
    df: DataFrame, condition: Column, key: str = "_id", order: Order = ()
) -> tuple[DataFrame, DataFrame]:
    """Delete the first match and return the new snapshot and the deleted document."""
    is_target = first_match(df, condition, key, order)
    return delete_where(df, is_target), df.filter(is_target)
