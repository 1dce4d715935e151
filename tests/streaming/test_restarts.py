"""Tests that streams converge to the batch result regardless of arrival order or failure point."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changeflow.plans import changes_sql, operations, streams
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import materialize
from changeflow.sources.tables import SCHEMAS, SNAPSHOTS
from changeflow.streaming import changelog, reordering, sessions
from changeflow.streaming.changelog import WEIGHT
from tests.plans.test_against_models import EXPECTED as MODELS
from tests.plans.test_against_sql import EXPECTED as SQL
from tests.support import models
from tests.support.datasets import assert_rows
from tests.support.metrics import Run

LATE_EVENTS = """
SELECT DISTINCT seq, ts, actor, event, received_at FROM ops_log
WHERE event IN ('LOGON', 'LOGOFF') AND received_at > ts + INTERVAL 1 HOUR
"""


def check_audit_tables(output, data):
    assert_rows(output.read("bonuses"), data.sql(changes_sql.HIRE_BONUSES))
    assert_rows(
        output.read("deleted_employees"), data.sql(changes_sql.DELETED_EMPLOYEES)
    )


def check_governance_tables(output, data):
    batch_output = Output(output.spark)
    operations.ddl_governance_job(output.spark, data.path, batch_output.path)
    for name in operations.GOVERNANCE_TABLES:
        assert_rows(
            output.read(name), Output(output.spark, batch_output.path).read(name)
        )


def check_late_events(output, data):
    counts_sql = f"SELECT event, count(*) AS events FROM ({LATE_EVENTS}) GROUP BY event"
    assert_rows(output.read("late_events"), data.sql(LATE_EVENTS))
    assert_rows(sessions.read_late_counts(output), data.sql(counts_sql))


def check_corrections(output, _data):
    assert not output.read("committed_changes").filter(f"{WEIGHT} < 0").isEmpty()


def check_balances(output, data):
    balances = output.read("balances").select("acc_id", "balance")
    assert_rows(balances, models.settle_transfers(data).balances.items())


STREAMS = {
    streams.stream_audit: ("employee_changes", check_audit_tables),
    streams.stream_replica: ("employee_changes", None),
    streams.stream_guarded_changes: ("employee_changes", None),
    streams.stream_policy_alerts: ("ops_log", None),
    streams.stream_schema_audit: ("ops_log", check_governance_tables),
    streams.stream_failed_login_counts: ("ops_log", None),
    streams.stream_sessions: ("ops_log", check_late_events),
    streams.stream_committed_changes: ("txn_log", check_corrections),
    streams.stream_transfer_settlement: ("transfers", check_balances),
    streams.stream_text_index: ("doc_inserts", None),
}


@contextmanager
def cut_off(monkeypatch, when):
    """Fail the next micro-batch once its files are written, either before or after publishing."""
    original_finish = Release.finish
    original_release = Output.release

    def fail_before_publishing(self):
        original_finish(self)
        raise InterruptedError("cut off")

    @contextmanager
    def fail_after_publishing(self):
        with original_release(self) as release:
            yield release
        raise InterruptedError("cut off")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        if when == "before publishing":
            patch.setattr(Release, "finish", fail_before_publishing)
        else:
            patch.setattr(Output, "release", fail_after_publishing)
        yield


@pytest.mark.parametrize("job", STREAMS)
def test_stream_handles_late_rows_duplicates_and_restart(
    spark, messy, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("changeflow.sources.output.FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr("changeflow.sources.layouts.MAX_LISTED_KEYS", 2)
    log_name, check_other_tables = STREAMS[job]
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    log_dir = input_dir / f"{log_name}.parquet"
    log_dir.mkdir(parents=True)
    for snapshot in SNAPSHOTS:
        pq.write_table(messy.arrow(snapshot), input_dir / f"{snapshot}.parquet")

    # Rows arrive in order, except in the middle third: every other row is late and some repeat.
    log = messy.arrow(log_name).sort_by("seq")
    third = log.num_rows // 3
    middle = range(third, 2 * third)
    first_batch = pa.concat_tables([log[:third], log.take(list(middle[::2]))])
    second_batch = pa.concat_tables(
        [log[2 * third :], log.take([*middle[1::2], *middle[::6]])]
    )

    pq.write_table(first_batch, log_dir / "first.parquet")
    job(spark, str(input_dir), output_dir)
    pq.write_table(second_batch, log_dir / "second.parquet")
    for failure_point in ("before publishing", "after publishing"):
        with cut_off(monkeypatch, failure_point):
            job(spark, str(input_dir), output_dir)
    result = job(spark, str(input_dir), output_dir)

    assert_rows(result, messy.sql(SQL[job]) if job in SQL else MODELS[job](messy))
    if check_other_tables:
        check_other_tables(Output(spark, output_dir), messy)


def test_batch_resolves_and_rewrites_only_affected_keys(
    spark, table, tmp_path, monkeypatch
):
    output = Output(spark, tmp_path)
    resolved_ids = []
    build_timeline = reordering.session_timeline

    def record_session_ids(log):
        resolved_ids.append({row.session_id for row in log.collect()})
        return build_timeline(log)

    def process_batch(*events):
        rows = [
            (*ids, datetime(2025, 3, 3), "ANA", kind, *[None] * 5)
            for *ids, kind in events
        ]
        with output.release() as release:
            reordering.commit_changes(table(SCHEMAS["txn_log"], rows), release)

    monkeypatch.setattr(reordering, "session_timeline", record_session_ids)
    process_batch(*((session, session, "DML") for session in range(50)))
    process_batch((100, 7, "COMMIT"))
    written_df = spark.read.parquet(
        f"{tmp_path}/{output.tables['pending_events'].folders[-1]}"
    )
    assert resolved_ids[-1] == {7}
    assert_rows(written_df.select("session_id", WEIGHT), [(7, -1)])
    assert_rows(
        output.read("committed_changes").select("seq", "commit_seq"), [(7, 100)]
    )


def test_batch_sessions_are_not_broadcast(spark, table, tmp_path, monkeypatch):
    output = Output(spark, tmp_path)
    broadcast_counts = []
    ids = range(1_000)

    def materialize_with_metrics(df):
        broadcast_counts.append(Run(df).broadcast_rows)
        return materialize(df)

    for module in (changelog, reordering):
        monkeypatch.setattr(module, "materialize", materialize_with_metrics)
    for start, kind, step in (
        (0, "DML", 1),
        (4_000, "COMMIT", 1),
        (2_000, "ROLLBACK", 2),
    ):
        rows = [
            (start + n, n, datetime(2025, 3, 3), "ANA", kind, *[None] * 5)
            for n in ids[::step]
        ]
        with output.release() as release:
            reordering.commit_changes(table(SCHEMAS["txn_log"], rows), release)
    assert sum(broadcast_counts) == 0
    committed = changelog.get_current_rows(
        output.read("committed_changes"), ["seq", "commit_seq"]
    )
    assert_rows(committed, [(n, 4_000 + n) for n in ids[1::2]])


def test_single_file_log_is_split_into_batches_and_reprocessed_only_if_changed(
    spark, messy, tmp_path
):
    log = messy.arrow("ops_log")
    file = tmp_path / "ops_log.parquet"
    output = str(tmp_path / "with blank")

    def run_and_get_version():
        streams.stream_policy_alerts(spark, str(tmp_path), output)
        return Output(spark, output).version

    pq.write_table(log[:500], file)
    assert run_and_get_version() == run_and_get_version() == 3
    pq.write_table(log, file)
    assert run_and_get_version() > 3
    assert_rows(
        Output(spark, output).read("alerts"),
        messy.sql(SQL[streams.stream_policy_alerts]),
    )


def test_stream_starts_on_empty_folder_and_processes_new_files(spark, messy, tmp_path):
    log_dir = tmp_path / "ops_log.parquet"
    output_dir = str(tmp_path / "out")
    log_dir.mkdir()

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = streams.stream_policy_alerts
        stream_future = pool.submit(
            job, spark, str(tmp_path), output_dir, every="1 second"
        )
        try:
            wait_until(lambda: spark.streams.active)
            assert Output(spark, output_dir).read("alerts").isEmpty()
            pq.write_table(messy.arrow("ops_log"), tmp_path / "new.parquet")
            os.link(tmp_path / "new.parquet", log_dir / "new.parquet")
            wait_until(lambda: Output(spark, output_dir).version > 1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(stream_future.result(), messy.sql(SQL[job]))
