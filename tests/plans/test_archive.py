"""Test date partitioning, deduplication and partition pruning of audit records."""

from datetime import datetime

import pytest

from changeflow.plans import (
    archive,
    archive_sql,
    changes,
    operations,
    operations_sql,
    streams,
)
from changeflow.sources.output import Output
from tests.plans.test_against_sql import EXPECTED as SQL
from tests.support.datasets import assert_rows
from tests.support.metrics import Run


def event(seq, day, received_day):
    times = {
        "ts": datetime(2025, 3, day, 23),
        "received_at": datetime(2025, 3, received_day, 23),
    }
    return {"seq": seq, "event": "LOGON", **times}


def test_late_record_is_appended_only_to_its_event_date_partition(
    spark, make_dataset, tmp_path
):
    log = [
        event(1, 1, 1),
        event(2, 2, 2),
        event(3, 1, 4),
        event(3, 1, 4),
        event(4, 5, 5),
    ]
    data = make_dataset(ops_log=log)
    archive_dir = str(tmp_path)

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("ops_log/*/*/part-*")
        }

    archive.archive_logs(spark, data.path, archive_dir, cutoff="2025-03-03")
    before = get_file_mtimes()
    archive.archive_logs(spark, data.path, archive_dir, cutoff="2025-03-05")
    assert before.items() <= get_file_mtimes().items()
    assert [path.parent.name for path in get_file_mtimes().keys() - before] == [
        "audit_date=2025-03-01"
    ]

    run = Run(
        archive.read_period(Output(spark, archive_dir), "2025-02-01", "2025-03-01")
    )
    assert sorted((row.seq, row.load_no) for row in run.rows) == [(1, 1), (3, 2)]
    assert sum(scan.files for scan in run.scans) == 2


def test_rerun_after_partial_load_produces_same_archive(spark, messy, tmp_path):
    archive.archive_logs(spark, messy.path, str(tmp_path), cutoff="2025-03-20")
    records = archive.audit_archive_job(spark, messy.path, str(tmp_path))
    assert_rows(records, messy.sql(archive_sql.ARCHIVED_RECORDS))
    archive.archive_logs(spark, messy.path, str(tmp_path))
    assert Output(spark, tmp_path).version == 3
    sessions = operations.session_durations(spark, f"{tmp_path},no-input")
    assert_rows(sessions, messy.sql(operations_sql.SESSIONS))


@pytest.mark.parametrize(
    ("job", "times"),
    [
        (changes.table_audit_job, {"audit": "entry_date"}),
        (operations.ddl_governance_job, operations.GOVERNANCE_TIMES),
        (operations.access_audit_job, operations.ACCESS_TIMES),
        (streams.stream_audit, changes.AUDIT_TIMES),
    ],
    ids=["table", "schema", "access", "stream"],
)
def test_audit_date_filter_prunes_partitions(spark, messy, tmp_path, job, times):
    result = job(spark, messy.path, str(tmp_path), by_date=True)
    assert_rows(result.drop(archive.DAY), messy.sql(SQL[job]))
    for name, time_col in times.items():
        df = Output(spark, tmp_path).read(name)
        records = df.collect()
        day = records[0][time_col].date()
        run = Run(df.filter(f"audit_date = '{day}'"))
        assert set(run.rows) == {row for row in records if row[time_col].date() == day}
        partition_files = [
            file for file in df.inputFiles() if f"audit_date={day}" in file
        ]
        assert run.scans[0].files == len(partition_files) < len(df.inputFiles())
        assert "PartitionFilters -> [isnotnull(audit_date" in run.scans[0].description
