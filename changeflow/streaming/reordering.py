"""Incremental resolution of a transaction log with out-of-order events.

Every stored row has a *horizon*: the highest `seq` at which a new event in the same session could
still affect or depend on it. For example, a change's horizon is the end of its transaction. Rows
without a horizon yet are *pending*. Each batch reads the stored rows whose horizon is at or after
its earliest `seq` for that session, reprocesses them with the new events and the sessions' pending
rows, and publishes the difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from changeflow.functions.predicates import all_not_null
from changeflow.operators.joins import union_by_name
from changeflow.operators.timeline import nearest
from changeflow.operators.transactions import (
    is_mode_switch,
    outcome_columns,
    session_timeline,
)
from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Release
from changeflow.sources.scratch import materialize
from changeflow.streaming.changelog import (
    get_current_rows,
    consolidate_by_key,
    read_affected_rows,
    compute_changelog,
)

HORIZON = "horizon"


def commit_changes(batch: DataFrame, release: Release) -> None:
    """Update the `committed_changes`, `settled_events` and `pending_events` changelogs."""
    output, key = release.previous, "session_id"
    events = batch = materialize(batch)
    affected_df = read_affected_rows(
        output, "settled_events", batch, key, "seq", HORIZON
    )
    prev_pending = prev_committed = None
    if affected_df is not None:
        prev_pending = materialize(
            get_current_rows(output.read("pending_events", KeySet.of(batch, key)))
        )
        events = union_by_name([batch, affected_df, prev_pending])
        prev_committed = _filter_committed(affected_df)
    resolved = materialize(_resolve_with_horizon(events.select(*batch.columns)))

    settled = resolved.filter(all_not_null(HORIZON))
    pending = resolved.filter(isnull(HORIZON))
    release.accumulate("settled_events", compute_changelog(affected_df, settled))
    release.accumulate_by_key(
        "pending_events",
        compute_changelog(prev_pending, pending),
        key,
        consolidate_by_key(key),
    )
    release.accumulate(
        "committed_changes",
        compute_changelog(prev_committed, _filter_committed(settled)),
    )


def _resolve_with_horizon(log: DataFrame) -> DataFrame:
    """Add `commit_seq` and `horizon` to each row.

    The horizon is the end of the row's transaction. For a mode switch, it is the end of the next
    mode switch's transaction.
    """
    outcome = outcome_columns()
    transaction = struct(outcome["end_seq"].alias("end_seq"))
    next_switch = nearest(when(is_mode_switch(), transaction))
    df = session_timeline(log).look_ahead(next_switch=next_switch).rows()
    horizon = when(is_mode_switch(), col("next_switch.end_seq")).otherwise(
        outcome["end_seq"]
    )
    return df.select(
        *log.columns, outcome["commit_seq"].alias("commit_seq"), horizon.alias(HORIZON)
    )


def _filter_committed(resolved: DataFrame) -> DataFrame:
    return resolved.filter(all_not_null("commit_seq")).drop(
        "kind", "savepoint_name", HORIZON
    )
