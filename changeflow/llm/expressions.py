"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    transform,
    translate,
    xxhash64,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite document join key that handles null IDs and IDs shared across texts."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` or its lambdas reuse it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
