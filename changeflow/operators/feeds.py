"""Audit and validation operators for a change data capture (CDC) feed.

A feed has one row per table row affected by a statement: `seq`, `stmt_id`, `ts`, `actor`, `op`,
the key before and after the change (`old_id`, `new_id`), and the before and after images of the
other fields as structs (`old_row`, `new_row`). Inserts have no before image and deletes have no
after image. A statement that affects no rows emits a single marker row with neither.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from changeflow.functions.numbers import sum_money
from changeflow.functions.predicates import holds, all_not_null
from changeflow.functions.text import concat_text
from changeflow.functions.times import iso_text
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.refusals import Violation
from changeflow.sources.scratch import materialize

INSERT = "Insert"
UPDATE = "Update"
DELETE = "Delete"

Scope = Literal["statement", "row"]

# Audit message prefixes. The user name or row count is appended without a separator.
OPERATION_MESSAGES = {
    INSERT: "Inserted by ",
    UPDATE: "Updated by ",
    DELETE: "Deleted by ",
}
INSERT_GREETING = "You Just Inserted a Row Mr."
ROWS_AFFECTED_MESSAGE = "Total rows affected: "


def affects_row() -> Column:
    """Return a predicate that excludes the marker rows of statements that affected no rows."""
    return col("old_id").isNotNull() | col("new_id").isNotNull()


def audit_trail(feed: DataFrame, **fields: str) -> DataFrame:
    """Return one row per change with the new and old field values, user, timestamp and operation.

    For example, `name="last_name"` audits the field `last_name` as `new_name` and `old_name`.
    """
    value_columns = [
        col(f"{side}_row")[field].alias(f"{side}_{alias}")
        for alias, field in fields.items()
        for side in ("new", "old")
    ]
    return deduplicate_log(
        feed.filter(affects_row()),
        *value_columns,
        col("actor").alias("user_name"),
        col("ts").alias("entry_date"),
        col("op").alias("operation"),
    )


def describe_changes(audit_df: DataFrame) -> DataFrame:
    """Add a `message` with the operation and user to each audit row, and a `greeting` to inserts."""
    operation = col("operation")
    user = col("user_name")
    messages = [
        when(operation == op, concat_text(prefix, user))
        for op, prefix in OPERATION_MESSAGES.items()
    ]
    greeting = when(operation == INSERT, concat_text(INSERT_GREETING, user))
    return audit_df.withColumns({"message": coalesce(*messages), "greeting": greeting})


def derive_on_insert(feed: DataFrame, **columns: Column) -> DataFrame:
    """Evaluate the given column expressions once per inserted row."""
    inserts = feed.filter((col("op") == INSERT) & col("new_id").isNotNull())
    return deduplicate_log(
        inserts, *(column.alias(name) for name, column in columns.items())
    )


def archive_deleted(feed: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return the key and last values of each deleted row, with the deleting user and timestamp."""
    return deduplicate_log(
        feed.filter((col("op") == DELETE) & col("old_id").isNotNull()),
        col("old_id").alias(key),
        *(col("old_row")[field].alias(field) for field in fields),
        col("actor").alias("deleted_by"),
        col("ts").alias("deleted_on"),
    )


def validate_changes(
    feed: DataFrame, violation: Violation, scope: Scope = "statement"
) -> DataFrame:
    """Flag rule violations in `offends`, and set `error_code` and `message` on rejected changes.

    A single violating row rejects its entire statement unless `scope` is `row`.
    """
    if scope == "row":
        flagged = feed.withColumn("_rejected", violation.condition)
    elif scope == "statement":
        rejected_ids = materialize(
            feed.filter(violation.condition).select("stmt_id").distinct()
        )
        flagged = join_null_safe(
            feed, rejected_ids.withColumn("_rejected", lit(True)), ["stmt_id"]
        )
    else:
        raise ValueError(f"scope must be 'statement' or 'row', not {scope!r}")
    return flagged.withColumns(
        {
            "offends": holds(violation.condition),
            "error_code": when(col("_rejected"), violation.code),
            "message": when(col("_rejected"), violation.message),
        }
    ).drop("_rejected")


def split_valid_changes(
    feed: DataFrame, violation: Violation, scope: Scope = "statement"
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into a feed of accepted changes and a feed of rejected changes.

    Only the rejected statement IDs are materialized, so each consumer scans only what it needs.
    """
    validated = validate_changes(feed, violation, scope)
    is_rejected = all_not_null("error_code")
    return validated.filter(~is_rejected).select(*feed.columns), validated.filter(
        is_rejected
    )


def statement_row_counts(feed: DataFrame) -> DataFrame:
    """Return each statement's affected row count (including zero) and its first row's metadata."""
    changes = deduplicate_log(
        feed, "stmt_id", "op", "actor", "ts", affects_row().alias("touches")
    )
    statements = changes.groupBy("stmt_id").agg(
        min_by(struct("op", "actor", "ts"), "seq").alias("first"),
        count_if("touches").alias("rows_affected"),
    )
    message = concat_text(ROWS_AFFECTED_MESSAGE, col("rows_affected"))
    return statements.select(
        "stmt_id", "first.*", "rows_affected", message.alias("message")
    )


def changed_fields(feed: DataFrame, key: str) -> DataFrame:
    """Return one row per field changed by an update, including the key, with values as strings."""

    def diff_field(name: str, old: Column, new: Column, data_type: DataType) -> Column:
        values = [
            _as_text(old, data_type).alias("old_value"),
            _as_text(new, data_type).alias("new_value"),
        ]
        return when(
            ~old.eqNullSafe(new), struct(lit(name).alias("field_name"), *values)
        )

    diffs = [
        diff_field(key, col("old_id"), col("new_id"), feed.schema["old_id"].dataType)
    ]
    for field in feed.schema["old_row"].dataType:
        old, new = col("old_row")[field.name], col("new_row")[field.name]
        diffs.append(diff_field(field.name, old, new, field.dataType))
    updates = feed.filter(all_not_null("old_id", "new_id"))
    field_changes = updates.select("seq", inline(array(*diffs)), "actor", "ts")
    return deduplicate_log(field_changes.filter(col("field_name").isNotNull()))


def _as_text(value: Column, data_type: DataType) -> Column:
    return (
        iso_text(value)
        if isinstance(data_type, TimestampNTZType)
        else value.cast("string")
    )


def daily_group_totals(
    snapshot: DataFrame, feed: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Return each group's end-of-day `row_count` and `total` for every `change_date` affecting it.

    Totals are computed incrementally by subtracting before images and adding after images, so the
    table is never rebuilt. Deltas are pre-aggregated so the window sees one row per group and day.
    """

    def build_delta(side: str, sign: int) -> Column:
        image = col(f"{side}_row")
        signed_amount = image[amount_col] * sign
        fields = (
            image[group_col].alias(group_col),
            lit(sign).alias("rows"),
            signed_amount.alias("sum"),
        )
        return when(col(f"{side}_id").isNotNull(), struct(*fields)).alias(side)

    changes = deduplicate_log(
        feed,
        to_date("ts").alias("change_date"),
        build_delta("old", -1),
        build_delta("new", 1),
    )
    deltas = changes.select("change_date", inline(array("old", "new")))
    baseline = snapshot.select(
        group_col, lit(1).alias("rows"), col(amount_col).alias("sum")
    )
    running_window = Window.partitionBy(group_col).orderBy(
        asc_nulls_first("change_date")
    )
    return (
        union_by_name([deltas.filter(all_not_null("rows")), baseline])
        .groupBy(group_col, "change_date")
        .agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum"))
        .select(
            group_col,
            "change_date",
            F.sum("rows").over(running_window).alias("row_count"),
            sum_money(F.sum("sum").over(running_window)).alias("total"),
        )
        .filter(col("change_date").isNotNull())
    )
