"""Row-level validation that rejects rows with an error code and message without failing the job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from changeflow.functions.predicates import any_of


@dataclass(frozen=True)
class Violation:
    """A validation error and the condition that triggers it."""

    name: str
    code: int
    message: str
    condition: Column


def any_violation(violations: Sequence[Violation]) -> Column:
    """Return whether a row matches at least one violation condition."""
    return any_of(*(violation.condition for violation in violations))


def first_violation(violations: Sequence[Violation], attribute: str) -> Column:
    """Return the `name`, `code` or `message` of the first matching violation, or null if none."""
    return coalesce(*(when(v.condition, getattr(v, attribute)) for v in violations))
