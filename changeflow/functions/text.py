"""String formatting for reports, messages and email handles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring,
    upper,
)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, skipping nulls. An empty result becomes null."""
    columns = [
        lit(part) if isinstance(part, str) else part.cast("string") for part in parts
    ]
    return nullif(concat_ws("", *columns), lit(""))


def number_text(number: Column) -> Column:
    """Format a decimal in plain notation without trailing fractional zeros: 24000, 10.5, 0.25."""
    return regexp_replace(number.cast("string"), r"\.0+$|(\.\d*[1-9])0+$", "$1")


def email_handle(first_name: Column, last_name: Column) -> Column:
    """Build an uppercase email handle from the first initial and last name."""
    return upper(concat_text(substring(first_name, 1, 1), last_name))
