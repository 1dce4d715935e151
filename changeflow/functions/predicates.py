"""Document filter predicates shared by searches, updates and deletes.

Paths may use dot notation, as in `scores.math`. Null represents a missing field, which fails every
value comparison except `not_equal`. Predicates are kept simple to allow Parquet pushdown, so they
may evaluate to null; negate them with `is_false_or_null` instead of `~`.
"""

import operator
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, isnotnull, lit


def holds(condition: Column) -> Column:
    """Check whether the condition is true, treating null as false."""
    return coalesce(condition, lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Check whether the condition is false or null."""
    return ~holds(condition)


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND. With no conditions, every document matches."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(*conditions: Column) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*paths: str) -> Column:
    """Check that all fields are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return all_of(*map(isnotnull, paths))


def equals(path: str, value: Any) -> Column:
    """Check whether the field equals `value`. `None` matches a missing field."""
    return col(path).isNull() if value is None else col(path) == value


def not_equal(path: str, value: Any) -> Column:
    """Check whether the field differs from `value`, using a null-safe comparison."""
    return ~col(path).eqNullSafe(value)


def in_range(
    path: str,
    *,
    above: Any = None,
    at_least: Any = None,
    below: Any = None,
    up_to: Any = None
) -> Column:
    """Check whether the field is within all the given bounds."""
    bounds = {
        operator.gt: above,
        operator.ge: at_least,
        operator.lt: below,
        operator.le: up_to,
    }
    field = col(path)
    return all_of(
        *(op(field, bound) for op, bound in bounds.items() if bound is not None)
    )


def has_element(path: str, value: Any) -> Column:
    """Check whether the array field contains `value`."""
    return array_contains(col(path), value)


def matches(path: str, pattern: str, *, ignore_case: bool = False) -> Column:
    """Check for a regex match anywhere in the field. Only LF counts as a line terminator."""
    flags = "(?diu)" if ignore_case else "(?d)"
    return col(path).rlike(flags + pattern)
