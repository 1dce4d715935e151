"""Tests that session state scales with active users and arbitrarily late events still apply."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from changeflow.operators.sessions import session_durations
from changeflow.sources.output import Output
from changeflow.streaming.changelog import get_current_rows
from changeflow.streaming.sessions import (
    close_sessions,
    read_late_counts,
    read_sessions,
)
from tests.support.datasets import assert_rows
from tests.support.metrics import record_writes

EVENTS = "seq bigint, ts timestamp_ntz, actor string, event string"
USERS = 300


def shift_change(day):
    """Generate a LOGOFF for each user's previous-day session, followed by a new LOGON."""
    noon = datetime(2025, 3, 1, 12) + timedelta(days=day)
    return [
        (
            10_000 * day + 1_000 * step + user,
            noon + timedelta(hours=step),
            f"U{user}",
            event,
        )
        for step, event in enumerate(["LOGOFF", "LOGON"])
        for user in range(USERS)
    ]


def test_state_stays_bounded_and_late_events_are_applied(spark, table, tmp_path):
    late_events = [
        (-1, datetime(2025, 3, 1, 8), "U1", "LOGON"),
        (-2, datetime(2025, 3, 2, 20), "U2", "LOGOFF"),
        *shift_change(1)[::50],
    ]
    batches = [*map(shift_change, range(7)), late_events]
    output, state_sizes = Output(spark, tmp_path), []
    for batch in batches:
        with output.release() as release:
            close_sessions(table(EVENTS, batch), release, is_late=lit(False))
        state_sizes.append(output.read("open_sessions").count())

    assert max(state_sizes) <= 7 * USERS and USERS in state_sizes[3:]
    unmatched_df = output.read("unmatched_logoffs").groupBy("username").sum("weight")
    assert_rows(unmatched_df.filter(unmatched_df[1] != 1), [("U1", 0), ("U2", 2)])
    expected = session_durations(
        table(EVENTS, [event for batch in batches for event in batch])
    )
    assert_rows(read_sessions(output), expected.filter("logoff_time IS NOT NULL"))


def test_batch_is_read_once_and_total_rows_scanned_is_bounded(
    spark, table, tmp_path, monkeypatch
):
    output = Output(spark, tmp_path / "out")
    is_late = col("seq") % 100 == 0
    with output.release() as release:
        close_sessions(table(EVENTS, shift_change(0)), release, is_late)
    rows = [row for day in range(1, 11) for row in shift_change(day)]
    folder = f"{tmp_path}/batch"
    table(EVENTS, rows).write.parquet(folder)

    runs = record_writes(monkeypatch)
    with output.release() as release:
        close_sessions(spark.read.parquet(folder), release, is_late)
    assert sum(run.rows_read(folder) for run in runs) == len(rows)
    assert sum(scan.rows for run in runs for scan in run.scans) < 5 * len(rows)


def test_handles_nulls_duplicates_and_empty_batches(spark, table, tmp_path):
    def ts(hour):
        return datetime(2025, 3, 1, hour)

    first = [
        *[(1, ts(8), "ANA", "LOGON", False), (2, ts(9), "BO", "LOGON", True)] * 2,
        (3, ts(9), None, "LOGON", False),
        (4, ts(9), None, "LOGOFF", True),
        (5, ts(9), "ANA", "LOGOFF", None),
        (6, None, "CY", "LOGON", False),
        (7, ts(9), "BO", "LOGOFF", False),
    ]
    second = [
        *first,
        (8, ts(10), "ANA", "LOGOFF", False),
        (9, ts(11), "ANA", None, False),
    ]
    output = Output(spark, tmp_path)
    for rows in ([], first, [], second):
        with output.release() as release:
            close_sessions(
                table(f"{EVENTS}, delayed boolean", rows), release, col("delayed")
            )

    assert_rows(read_sessions(output), [(1, "ANA", ts(8), ts(10), 120)])
    assert_rows(get_current_rows(output.read("open_sessions")), [(6, "CY", None)])
    assert_rows(
        get_current_rows(output.read("unmatched_logoffs")),
        [(7, "BO", ts(9), ts(9).date())],
    )
    assert_rows(output.read("late_events"), [first[1], first[5]])
    assert_rows(read_late_counts(output), [("LOGON", 1), ("LOGOFF", 1)])
