"""Insert operators: appends, ID assignment, unique key validation and inserts through views.

Requests are log rows that must already be deduplicated. They are ordered by `seq`.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from changeflow.functions.numbers import round_to_type
from changeflow.functions.predicates import all_not_null
from changeflow.operators.joins import union_by_name
from changeflow.operators.ordering import number_rows

INSERTED = "inserted"
DUPLICATE = "duplicate"
INVALID = "invalid"
SKIPPED = "skipped"


def align_to_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly.

    When matching by name, missing columns get their default or null, and extra columns are only
    available to default expressions. When matching by position, `df` must have every column.
    """
    if by_position:
        if len(df.columns) != len(schema):
            raise ValueError(f"Expected {len(schema)} columns, got {len(df.columns)}.")
        df = df.toDF(*schema.names)
    values = {**(defaults or {}), **{name: col(name) for name in df.columns}}
    return df.select(
        *(
            round_to_type(lit(values.get(f.name)), f.dataType).alias(f.name)
            for f in schema
        )
    )


def append_rows(
    table: DataFrame,
    new_rows: DataFrame,
    defaults: Mapping[str, Any] | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Append `new_rows` to the table after applying `align_to_schema`. Keys are not validated."""
    return table.unionByName(
        align_to_schema(new_rows, table.schema, defaults, by_position)
    )


def assign_request_ids(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Assign two candidate IDs to each request, both consecutive in `seq` order.

    `new_id` continues from the table's row count, so it is also the count after the insert. If the
    existing keys have gaps it may duplicate one, which is flagged in `collides`. `safe_id`
    continues from the maximum key instead.
    """
    row_count, max_key = table.agg(count(key), zeroifnull(F.max(key))).first()
    position = col("_position")
    numbered = number_rows(requests, ["seq"], "_position").withColumns(
        {"new_id": position + row_count, "safe_id": position + max_key}
    )
    existing_ids = table.filter(col(key) > row_count).select(col(key).alias("_taken"))
    return numbered.join(existing_ids, col("new_id") == col("_taken"), "left").select(
        *requests.columns, "new_id", isnotnull("_taken").alias("collides"), "safe_id"
    )


def screen_inserts(
    table: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `status` to each request: `invalid` (null key), `duplicate` or `inserted`.

    Only the first request for each new key is inserted. Accepted requests are joined back on `seq`
    to avoid skew from frequently requested keys.
    """
    accepted = (
        requests.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.min("seq").alias("seq"))
        .join(table.select(*keys), list(keys), "left_anti")
        .select("seq", lit(True).alias("_wins"))
    )
    status = (
        when(col("_wins"), INSERTED)
        .when(all_not_null(*keys), DUPLICATE)
        .otherwise(INVALID)
    )
    return (
        requests.join(accepted, "seq", "left")
        .withColumn("status", status)
        .drop("_wins")
    )


def was_inserted() -> Column:
    return col("status") == INSERTED


def insert_missing_parents(
    parents: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Insert a parent row for each key missing from `parents`, using the key's first request.

    `created_seq` is the `seq` of that request, or null for existing parents. Columns missing from
    the requests are set to null.
    """
    parents = parents.drop("created_seq")
    common_columns = [name for name in parents.columns if name in requests.columns]
    first_requests = (
        requests.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            min_by(struct(*common_columns), "seq").alias("row"),
            F.min("seq").alias("created_seq"),
        )
    )
    new_parents = first_requests.join(parents, key, "left_anti").select(
        "row.*", "created_seq"
    )
    return union_by_name([parents, new_parents])


def insert_through_join(
    children: DataFrame,
    parents: DataFrame,
    requests: DataFrame,
    key: str,
    derived_columns: Mapping[str, Any],
) -> tuple[DataFrame, DataFrame]:
    """Insert into a view joining two tables on `key` and return the updated children and parents.

    `derived_columns` supplies the child columns that the view does not expose.
    """
    return append_rows(children, requests, derived_columns), insert_missing_parents(
        parents, requests, key
    )


def split_view_insert(
    requests: DataFrame, column_mappings: Mapping[str, Mapping[str, str]]
) -> dict[str, DataFrame]:
    """Split view inserts into rows for each base table, one per request, without deduplication.

    `column_mappings` maps each table name to a `{table column: view column}` mapping.
    """
    return {
        table: requests.select(
            *(col(source).alias(target) for target, source in mapping.items())
        )
        for table, mapping in column_mappings.items()
    }
