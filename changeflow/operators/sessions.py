"""Sessionization of logon and logoff events from an operations log.

The log has no session ID. Each user's events are ordered by `ts`, then `seq`: a logon opens a
session, and a logoff closes all of the user's open sessions, if any. Sessions never time out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from changeflow.functions.predicates import is_false_or_null, holds, all_not_null
from changeflow.functions.times import (
    minutes_between,
    time_bucket_index,
    seconds_between,
)
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.oplog import is_event
from changeflow.operators.timeline import Timeline, nearest


def session_events(log: DataFrame) -> DataFrame:
    """Extract logon and logoff events as `seq`, `ts`, `actor` and `is_logon`.

    Logoffs with a null actor cannot close a session and are dropped.
    """
    is_session_event = is_event("LOGON") | (
        is_event("LOGOFF") & col("actor").isNotNull()
    )
    return log.filter(is_session_event).select(
        "seq", "ts", "actor", is_event("LOGON").alias("is_logon")
    )


def pair_session_events(events: DataFrame) -> DataFrame:
    """Add `logoff_time`, `logoff_seq` and `duration_minutes` to each logon (null while open).

    Sessions closed by the same logoff share one duration, measured from their latest logon. On
    logoff rows, `closes` indicates whether any session was closed.
    """
    is_logon, ts = col("is_logon"), col("ts")
    paired = (
        Timeline.of(events, ["actor"], ["ts", "seq"])
        .look_back(last_logon=nearest(when(is_logon, ts)), was_online=nearest(is_logon))
        .look_ahead(
            next_logoff=nearest(when(~is_logon, ts)),
            next_logoff_seq=nearest(when(~is_logon, col("seq"))),
            timed_from=nearest(when(~is_logon, col("last_logon"))),
        )
        .rows()
    )
    logoff_time = when(is_logon, col("next_logoff"))
    return paired.select(
        *events.columns,
        logoff_time.alias("logoff_time"),
        minutes_between(col("timed_from"), logoff_time).alias("duration_minutes"),
        when(is_logon, col("next_logoff_seq")).alias("logoff_seq"),
        holds(~is_logon & col("was_online")).alias("closes"),
    )


def as_sessions(paired: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert paired events to a session table with one row per logon."""
    return paired.filter("is_logon").select(
        "seq",
        col("actor").alias("username"),
        col("ts").alias("logon_time"),
        "logoff_time",
        "duration_minutes",
        *extra_cols,
    )


def session_durations(log: DataFrame) -> DataFrame:
    """Return one session per logon. Sessions with a null actor stay open."""
    return as_sessions(pair_session_events(session_events(log)))


def latest_open(log: DataFrame) -> DataFrame:
    """Return the latest open logon and the open session count for each logged-on user.

    Only each user's last logoff is needed, which avoids a sort.
    """
    events = session_events(log).filter(all_not_null("actor"))
    order_key = struct("ts", "seq")
    last_logoffs = (
        events.filter(~col("is_logon"))
        .groupBy("actor")
        .agg(F.max(order_key).alias("off"))
    )
    logons = join_null_safe(events.filter("is_logon"), last_logoffs, ["actor"])
    return (
        deduplicate_log(
            logons.filter(is_false_or_null(order_key < col("off"))), "ts", "actor"
        )
        .groupBy(col("actor").alias("username"))
        .agg(F.max(order_key).alias("latest"), count("*").alias("open_sessions"))
        .select(
            "username",
            col("latest.seq").alias("logon_seq"),
            col("latest.ts").alias("logon_time"),
            "open_sessions",
        )
    )


def peak_users_online(log: DataFrame) -> DataFrame:
    """Compute daily peak concurrent users and the time each peak was first reached.

    Users are counted after all events at a timestamp. Logons and logoffs are netted per timestamp,
    so a daily window has at most one row per second. Counts are then carried over between days.
    """
    online = col("is_logon").cast("int")
    deltas = (
        Timeline.of(
            session_events(log).filter(all_not_null("actor")), ["actor"], ["ts", "seq"]
        )
        .look_back(was_online=nearest(online))
        .rows()
        .groupBy(to_date("ts").alias("activity_date"), "ts")
        .agg(F.sum(online - zeroifnull("was_online")).alias("change"))
    )
    intraday_change = F.sum("change").over(
        Window.partitionBy("activity_date").orderBy("ts")
    )
    daily_stats = (
        deltas.withColumn("gain", intraday_change)
        .groupBy("activity_date")
        .agg(
            F.sum("change").alias("change"),
            F.max("gain").alias("peak_gain"),
            min_by("ts", struct(-col("gain"), "ts")).alias("peak_at"),
        )
    )
    users_at_midnight = F.sum("change").over(Window.orderBy("activity_date")) - col(
        "change"
    )
    peak_users = (users_at_midnight + col("peak_gain")).alias("peak_users")
    return daily_stats.select("activity_date", peak_users, "peak_at")


def match_actions_to_sessions(actions: DataFrame, log: DataFrame) -> DataFrame:
    """Match each `(seq, actor, ts)` action to the actor's latest session active at that time.

    Session bounds are inclusive. `logon_seq` and `logon_time` are null for actions outside any
    session. Actions and session events are merged into one timeline to avoid a range join.
    """
    # Break timestamp ties by ordering logons first, then actions, then logoffs.
    logon, action, logoff = range(3)
    events = session_events(log).filter(all_not_null("actor"))
    all_events = union_by_name(
        [
            events.select(
                "seq",
                "actor",
                "ts",
                when(col("is_logon"), logon).otherwise(logoff).alias("turn"),
            ),
            actions.select("seq", "actor", "ts", lit(action).alias("turn")),
        ]
    )
    event_type = col("turn")
    order_key = struct("ts", "seq")
    enriched_actions = (
        Timeline.of(all_events, ["actor"], ["ts", "turn", "seq"])
        .look_back(
            on=nearest(when(event_type == logon, order_key)),
            off=nearest(when(event_type == logoff, order_key)),
        )
        .rows()
        .filter(event_type == action)
    )
    session = when(is_false_or_null(col("on") < col("off")), col("on"))
    return enriched_actions.select(
        "seq",
        "actor",
        "ts",
        session["seq"].alias("logon_seq"),
        session["ts"].alias("logon_time"),
    )


def failure_bursts(
    log: DataFrame, is_failure: Column, gap: int, min_attempts: int
) -> DataFrame:
    """Find per-user bursts of at least `min_attempts` failures spaced at most `gap` seconds apart.

    `then_logged_on` indicates whether the user logged on within `gap` seconds of the last failure.
    Events are pre-aggregated into buckets of `gap` seconds. Failures in one bucket always belong to
    the same burst, so even a user under attack contributes only one row per bucket to the window.
    """
    events = deduplicate_log(
        log.filter(is_failure | is_event("LOGON")),
        "ts",
        "actor",
        holds(is_failure).alias("failed"),
    )
    failure_time = when(col("failed"), col("ts"))
    logon_time = when(~col("failed") & col("actor").isNotNull(), col("ts"))
    buckets = events.groupBy(
        "actor", time_bucket_index(col("ts"), gap).alias("period")
    ).agg(
        count(failure_time).alias("attempts"),
        F.min(failure_time).alias("first_attempt"),
        F.max(failure_time).alias("last_attempt"),
        F.min(logon_time).alias("first_logon"),
        F.max(logon_time).alias("last_logon"),
    )

    actor_window = Window.partitionBy("actor").orderBy("period")
    first = col("first_attempt")
    last = col("last_attempt")
    continues_burst = seconds_between(lag(last).over(actor_window), first) <= gap
    logon_in_next_bucket = (
        seconds_between(last, lead("first_logon").over(actor_window)) <= gap
    )
    return (
        buckets.withColumns(
            {
                "starts_burst": is_false_or_null(continues_burst),
                "logon_follows": holds(
                    (col("last_logon") >= last) | logon_in_next_bucket
                ),
            }
        )
        .filter(col("attempts") > 0)
        .withColumn("burst", count_if("starts_burst").over(actor_window))
        .groupBy(col("actor").alias("username"), "burst")
        .agg(
            F.min(first).alias("first_attempt"),
            F.max(last).alias("last_attempt"),
            F.sum("attempts").alias("attempts"),
            max_by("logon_follows", "period").alias("then_logged_on"),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("burst")
    )
