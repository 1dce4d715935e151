"""Discovery of jobs and queries by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from changeflow.plans import (
    archive,
    books,
    captures,
    changes,
    operations,
    salaries,
    school,
    staff,
    streams,
    transactions,
    transfers,
)

MODULES = [
    *(changes, captures, operations, archive, staff, salaries),
    *(school, books, transactions, transfers, streams),
]


def all_plans(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public `(spark, input_dir, ...) -> DataFrame` functions by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }
