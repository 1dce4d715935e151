"""Incrementally build user sessions from logon and logoff events.

The only state is the set of open logons, each of which is evicted at its logoff. State size
therefore scales with the number of users online, not the age of the stream. This does not require
a watermark: the published tables retain every evicted event, and an out-of-order batch reloads
its users' events from the tail of those tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, to_date, when

from changeflow.functions.predicates import all_not_null
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.oplog import is_event
from changeflow.operators.sessions import (
    as_sessions,
    pair_session_events,
    session_events,
)
from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import materialize, materialize_partitioned
from changeflow.streaming.appends import filter_new_rows
from changeflow.streaming.changelog import (
    get_current_rows,
    consolidate_by_key,
    read_affected_rows,
    compute_changelog,
)

# Spark supports data skipping on dates, but not on timestamps without a time zone.
_DAY = "logoff_date"
_LATE, _OUTCOME = "is_late", "outcome"


def logons_and_logoffs(log: DataFrame) -> DataFrame:
    """Select the events and columns that `close_sessions` needs from an operations log."""
    events = log.filter(is_event("LOGON", "LOGOFF"))
    return events.select("seq", "ts", "actor", "event", "received_at")


def close_sessions(batch: DataFrame, release: Release, is_late: Column) -> None:
    """Update the `sessions`, `open_sessions` and `unmatched_logoffs` changelogs.

    A logoff is unmatched if it closes no session. Late logons and logoffs are routed to
    `late_events` and counted.
    """
    output = release.previous
    batch = materialize_partitioned(batch.withColumn(_LATE, is_late), _LATE)
    late_events = materialize(
        filter_new_rows(
            deduplicate_log(batch.filter(_LATE).drop(_LATE)), output, "late_events"
        )
    )
    release.accumulate("late_events", late_events)
    release.accumulate(
        "late_counts",
        late_events.select("event", lit(1).alias("events")),
        _merge_counts,
    )

    events = session_events(batch.filter(~col(_LATE)).filter(all_not_null("actor")))
    prev_closed = prev_unmatched = prev_open = None
    if "sessions" in output:
        lookup_args = (
            materialize(_get_earliest_affected_logoffs(events)),
            "username",
            "logoff_time",
        )
        prev_closed = read_affected_rows(output, "sessions", *lookup_args, day=_DAY)
        prev_unmatched = read_affected_rows(
            output, "unmatched_logoffs", *lookup_args, day=_DAY
        )
        prev_open = materialize(
            get_current_rows(output.read("open_sessions", KeySet.of(*lookup_args[:2])))
        )
        events = union_by_name(
            [
                events,
                _sessions_to_events(prev_closed),
                _to_logon_events(prev_open),
                _to_logoff_events(prev_unmatched),
            ]
        )

    paired = materialize_partitioned(
        _with_outcome(pair_session_events(events)), _OUTCOME
    )
    paired = paired.withColumn(_DAY, to_date("logoff_time"))
    outcome = col(_OUTCOME)
    closed_sessions = as_sessions(
        paired.filter(outcome == "closed"), "logoff_seq", _DAY
    )
    open_sessions = as_sessions(paired.filter(outcome == "open"))[
        "seq", "username", "logon_time"
    ]
    unmatched_logoffs = _to_logoff_rows(paired.filter(outcome == "unmatched"))
    release.accumulate(
        "sessions", compute_changelog(prev_closed, closed_sessions), _sort_by_day
    )
    release.accumulate(
        "unmatched_logoffs",
        compute_changelog(prev_unmatched, unmatched_logoffs),
        _sort_by_day,
    )
    release.accumulate_by_key(
        "open_sessions",
        compute_changelog(prev_open, open_sessions),
        "username",
        consolidate_by_key("username"),
    )


def read_sessions(output: Output) -> DataFrame:
    """Return the current snapshot of closed sessions."""
    return get_current_rows(output.read("sessions").drop("logoff_seq", _DAY))


def read_late_counts(output: Output) -> DataFrame:
    """Return the number of late events per event type."""
    return _merge_counts(output.read("late_counts"))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event").agg(F.sum("events").alias("events"))


def _sort_by_day(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(_DAY)


def _get_earliest_affected_logoffs(events: DataFrame) -> DataFrame:
    """Return the earliest logoff each user's events may affect. Lookups need only this bound."""
    by_user = _to_logoff_rows(events).groupBy("username")
    return by_user.agg(
        F.min("logoff_time").alias("logoff_time"), F.min(_DAY).alias(_DAY)
    )


def _with_outcome(paired: DataFrame) -> DataFrame:
    """Add the outcome column and drop matched logoffs, which the session rows already include."""
    logon_outcome = when(all_not_null("logoff_time"), "closed").otherwise("open")
    outcome = when(col("is_logon"), logon_outcome).otherwise("unmatched")
    return paired.filter(~col("closes")).drop("closes").withColumn(_OUTCOME, outcome)


def _to_logoff_rows(events: DataFrame) -> DataFrame:
    rows = events.select("seq", "actor", "ts", to_date("ts"))
    return rows.toDF("logoff_seq", "username", "logoff_time", _DAY)


def _to_logon_events(rows: DataFrame) -> DataFrame:
    return _to_events(rows.select("seq", "logon_time", "username", lit(True)))


def _to_logoff_events(rows: DataFrame) -> DataFrame:
    return _to_events(rows.select("logoff_seq", "logoff_time", "username", lit(False)))


def _sessions_to_events(sessions: DataFrame) -> DataFrame:
    """Unpivot closed sessions into logon and logoff events in a single scan."""
    logon_cols = "seq", "logon_time", "username", lit(True)
    logoff_cols = "logoff_seq", "logoff_time", "username", lit(False)
    return _to_events(sessions.select(stack(lit(2), *logon_cols, *logoff_cols)))


def _to_events(rows: DataFrame) -> DataFrame:
    return rows.toDF("seq", "ts", "actor", "is_logon")
