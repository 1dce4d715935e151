"""Resolve which changes in a transaction log were committed.

The log has `seq`, `session_id`, `ts`, `kind` and `savepoint_name`. A `DML` row also has an `op`,
a key and the row's values after the statement. Within a session:

- a transaction ends with a `COMMIT`, a `ROLLBACK`, or a `DML` under autocommit, which commits
  itself and all pending changes;
- autocommit is initially off, and `AUTOCOMMIT_ON` and `AUTOCOMMIT_OFF` only change the mode;
- `ROLLBACK_TO` undoes the changes since the transaction's latest `SAVEPOINT` of that name, if
  there is one, and leaves the transaction open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from changeflow.functions.numbers import sum_money
from changeflow.functions.predicates import is_false_or_null, all_not_null
from changeflow.operators.feeds import DELETE, INSERT, UPDATE
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.ordering import running_totals
from changeflow.operators.ranges import range_max
from changeflow.operators.replicas import apply_actions
from changeflow.operators.timeline import Timeline, nearest, smallest, total
from changeflow.sources.scratch import materialize

COMMITTED = "committed"
ROLLED_BACK = "rolled_back"
UNDONE = "undone"
OPEN = "open"

CONTROL_COLUMNS = ["seq", "session_id", "ts", "kind", "savepoint_name"]


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def is_mode_switch() -> Column:
    return is_kind("AUTOCOMMIT_ON", "AUTOCOMMIT_OFF")


def session_timeline(log: DataFrame) -> Timeline:
    """Deduplicate the log and add the columns required by `outcome_columns`, in one shuffle.

    A change is undone if it comes after `undone_from`, the earliest savepoint targeted by any
    later `ROLLBACK_TO`. Later transactions cannot affect this check, since all of their
    savepoints come after the change.
    """
    seq = col("seq")
    savepoint_seq = col("savepoint_seq")
    is_savepoint = is_kind("SAVEPOINT") & col("savepoint_name").isNotNull()
    is_savepoint_rollback = is_kind("ROLLBACK_TO") & is_false_or_null(
        savepoint_seq < col("previous_end")
    )
    return (
        Timeline.of(log, ["session_id"], ["seq"])
        .look_back(
            by=["savepoint_name"], savepoint_seq=nearest(when(is_savepoint, seq))
        )
        .look_back(autocommit=nearest(when(is_mode_switch(), is_kind("AUTOCOMMIT_ON"))))
        .look_back(
            earlier_endings=total(_ends_transaction().cast("int")),
            previous_end=nearest(when(_ends_transaction(), seq)),
        )
        .look_ahead(
            next_ending=nearest(_transaction_end()),
            undone_from=smallest(when(is_savepoint_rollback, savepoint_seq)),
        )
    )


def outcome_columns() -> dict[str, Column]:
    """Return expressions for the status and transaction outcome of a `session_timeline` row."""
    txn_end = coalesce(_transaction_end(), "next_ending")
    is_committed = txn_end["commits"]
    outcome = (
        when(txn_end.isNull(), OPEN)
        .when(is_committed, COMMITTED)
        .otherwise(ROLLED_BACK)
    )
    is_undone = col("undone_from") < col("seq")
    return {
        "txn_no": col("earlier_endings") + 1,
        "end_seq": txn_end["seq"],
        "ended_at": txn_end["ts"],
        "outcome": outcome,
        "status": when(is_undone, UNDONE).otherwise(outcome),
        "commit_seq": when(
            is_kind("DML") & is_committed & is_false_or_null(is_undone), txn_end["seq"]
        ),
    }


def _ends_transaction() -> Column:
    return is_kind("COMMIT", "ROLLBACK") | (is_kind("DML") & col("autocommit"))


def _transaction_end() -> Column:
    is_commit = (~is_kind("ROLLBACK")).alias("commits")
    return when(_ends_transaction(), struct("seq", "ts", is_commit))


def resolve_changes(log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated `DML` rows with `seq`, `session_id`, `ts`, `columns` and their outcome.

    `txn_no`, `end_seq`, `ended_at` and `outcome` describe the row's transaction. `status` is
    `undone` if a rollback to a savepoint reverted the change; otherwise it matches the outcome:
    `committed`, `rolled_back` or `open`. `commit_seq` is set on committed changes only.
    """
    timeline_df = session_timeline(log.select(*CONTROL_COLUMNS, *columns)).rows()
    outcome_cols = [column.alias(name) for name, column in outcome_columns().items()]
    return timeline_df.filter(is_kind("DML")).select(
        "seq", "session_id", "ts", *columns, *outcome_cols
    )


def summarize_transactions(changes_df: DataFrame) -> DataFrame:
    """Aggregate resolved changes to one row per transaction, with timestamps, outcome and counts."""
    summary_df = changes_df.groupBy("session_id", "end_seq", "ended_at", "outcome").agg(
        F.min("seq").alias("first_seq"),
        min_by("ts", "seq").alias("started_at"),
        count("*").alias("dml_rows"),
        count_if(col("status") == UNDONE).alias("undone_rows"),
    )
    leading_cols = ["first_seq", "session_id", "started_at"]
    return summary_df.select(
        *leading_cols, *(c for c in summary_df.columns if c not in leading_cols)
    )


def apply_committed(base_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply the committed changes from `resolve_changes` to `base_df` in commit order.

    A delete removes its key; any other `op` is an upsert. `commit_seq` identifies the commit that
    last wrote each row. `changes_df` is read twice, so it should be a materialized table.
    """
    values = struct(*(name for name in base_df.columns if name != key))
    actions_df = _writes(changes_df, key).select(
        key,
        struct("commit_seq", "seq").alias("seq"),
        when(_is_upsert(), values).alias("row"),
    )
    merged_df = apply_actions(base_df, actions_df, key)
    return merged_df.select(*base_df.columns, "last_seq.commit_seq")


def committed_feed(base_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Build a change feed with before and after images from resolved changes that were committed.

    `op` reflects each change's effect on the table in commit order, regardless of the logged
    operation. Deletes of missing keys are no-ops and are omitted. `changes_df` must have an
    `actor` column.
    """
    values = struct(*(name for name in base_df.columns if name != key))
    metadata_cols = ["seq", "commit_seq", "ts", "actor"]
    writes_df = _writes(changes_df, key).select(
        key, *metadata_cols, when(_is_upsert(), values).alias("new_row")
    )
    versions_df = union_by_name(
        [writes_df, base_df.select(key, values.alias("new_row"))]
    )
    history_df = (
        Timeline.of(versions_df, [key], ["commit_seq", "seq"])
        # Wrap in a struct so that deletes, whose `new_row` is null, are not skipped.
        .look_back(previous=nearest(struct("new_row")))
        .rows()
        .withColumn("old_row", col("previous.new_row"))
    )
    has_old_row = all_not_null("old_row")
    has_new_row = all_not_null("new_row")
    return history_df.filter(all_not_null("seq") & (has_old_row | has_new_row)).select(
        *metadata_cols,
        when(~has_new_row, DELETE)
        .when(has_old_row, UPDATE)
        .otherwise(INSERT)
        .alias("op"),
        when(has_old_row, col(key)).alias("old_id"),
        when(has_new_row, col(key)).alias("new_id"),
        "old_row",
        "new_row",
    )


def snapshot_as_of(
    base_df: DataFrame, log: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Return a point-in-time snapshot of the table that includes only commits before `as_of`."""
    changes_df = resolve_changes(log, ["op", *base_df.columns])
    is_visible = col("ended_at") < as_of
    writes_df = (
        _writes(changes_df, key)
        .filter(is_visible)
        .select("seq", "commit_seq", "op", *base_df.columns)
    )
    return apply_committed(base_df, materialize(writes_df), key).drop("commit_seq")


def read_only_totals(
    base_df: DataFrame, log: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Compute the table's `row_count` and `total` amount as of each `READ_ONLY` row.

    No snapshot is built. Each committed write is reduced to a delta from the key's previous
    version, and one running total over the commits serves all readers.
    """
    writes_df = _writes(resolve_changes(log, ["op", key, amount_col]), key).select(
        key,
        "commit_seq",
        "seq",
        _is_upsert().cast("int").alias("rows"),
        zeroifnull(when(_is_upsert(), col(amount_col))).alias("sum"),
    )
    initial_df = base_df.select(
        key, lit(1).alias("rows"), zeroifnull(amount_col).alias("sum")
    )
    deltas_df = (
        Timeline.of(
            union_by_name([materialize(writes_df), initial_df]),
            [key],
            ["commit_seq", "seq"],
        )
        .look_back(rows_before=nearest(col("rows")), sum_before=nearest(col("sum")))
        .rows()
        .groupBy(col("commit_seq").alias("seq"))
        .agg(
            F.sum(col("rows") - zeroifnull("rows_before")).alias("rows"),
            F.sum(col("sum") - zeroifnull("sum_before")).alias("sum"),
        )
    )
    readers_df = deduplicate_log(log.filter(is_kind("READ_ONLY")), "session_id")
    totals_df = running_totals(
        union_by_name([deltas_df, readers_df]),
        ["seq"],
        {"row_count": "rows", "total": "sum"},
    )
    return totals_df.filter(all_not_null("session_id")).select(
        "seq", "session_id", "row_count", sum_money(col("total")).alias("total")
    )


def lost_updates(log: DataFrame, key: str) -> DataFrame:
    """Find committed writes that were pending while other writes to the same key were committed.

    `overwritten` counts those other writes and `last_overwritten_seq` is their maximum `seq`.
    With each key's writes numbered in commit order, they form a contiguous range: from the number
    committed when the write was issued to the number committed when it took effect. This avoids
    a pairwise self-join.
    """
    writes_df = _writes(resolve_changes(log, [key]), key)
    writes_df = materialize(writes_df.select("seq", "session_id", key, "commit_seq"))
    commits_df = writes_df.withColumns(
        {"at": col("commit_seq"), "is_commit": lit(True)}
    )
    # Probe the commit position twice per pending write: when issued, and just before its commit.
    probes_df = writes_df.filter(col("seq") < col("commit_seq")).withColumns(
        {"at": explode(array("seq", "commit_seq")), "is_commit": lit(False)}
    )
    numbered_df = materialize(
        Timeline.of(
            union_by_name([commits_df, probes_df]), [key], ["at", "is_commit", "seq"]
        )
        .look_back(position=total(col("is_commit").cast("int")))
        .rows()
    )
    points_df = numbered_df.filter("is_commit").select(
        key, "position", col("seq").alias("value")
    )
    pending_ranges_df = (
        numbered_df.filter(~col("is_commit"))
        .groupBy(*writes_df.columns)
        .agg(F.min("position").alias("low"), F.max("position").alias("high"))
    )
    return range_max(pending_ranges_df, points_df, key, "last_overwritten_seq").select(
        *writes_df.columns,
        (col("high") - col("low")).alias("overwritten"),
        "last_overwritten_seq",
    )


def _writes(changes_df: DataFrame, key: str) -> DataFrame:
    return changes_df.filter(col("commit_seq").isNotNull() & col(key).isNotNull())


def _is_upsert() -> Column:
    return is_false_or_null(col("op") == DELETE)
