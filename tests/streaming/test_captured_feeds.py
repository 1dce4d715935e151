"""Tests that captures append to a single change feed and streams read exactly what is published."""

import pytest
from pyspark.sql.functions import bit_xor, col, count, dayofmonth, isnull, lit

from changeflow.operators import digests, replicas
from changeflow.plans import captures, changes, streams
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import materialize
from changeflow.streaming.appends import append_new_rows
from tests.streaming.test_restarts import cut_off
from tests.support.datasets import assert_rows
from tests.support.metrics import Run, record_writes


@pytest.fixture(scope="module")
def snapshots(spark, messy):
    """Return employee snapshots: initial, after the feed, then with a new column and fewer rows."""
    first, feed = changes.read_snapshot_and_feed(spark, messy.path)
    second = materialize(changes.next_backup(first, feed))
    return (
        first,
        second,
        second.filter("employee_id % 3 > 0").withColumn("desk", col("job_id")),
    )


def test_streams_match_batch_jobs_across_captures_and_restarts(
    spark, messy, snapshots, tmp_path, monkeypatch
):
    feed_dir, audit_dir, guard_dir = (
        str(tmp_path / n) for n in ("feed", "audited", "guarded")
    )
    input_paths = f"{feed_dir},{messy.path}"
    captures.capture(*snapshots[:2], feed_dir, "ANA", "2025-04-01")
    assert_rows(streams.stream_replica(spark, input_paths), snapshots[1])
    with cut_off(monkeypatch, "after publishing"):
        streams.stream_guarded_changes(spark, input_paths, guard_dir)
    streams.stream_audit(spark, input_paths, audit_dir, backup=True)

    with pytest.raises(InterruptedError), Output(spark, feed_dir).release() as release:
        uncommitted_df = release.read(captures.FEED).withColumn(
            "seq", col("seq") + 10**6
        )
        release.append(captures.FEED, uncommitted_df)
        raise InterruptedError
    captures.capture(*snapshots[1:], feed_dir, "BO", "2025-04-02")

    audit_df = streams.stream_audit(spark, input_paths, audit_dir, backup=True)
    assert_rows(
        audit_df, changes.table_audit_job(spark, input_paths).select(*audit_df.columns)
    )
    assert_rows(Output(spark, audit_dir).read("backup"), snapshots[2])
    assert_rows(changes.sync_replica(spark, input_paths), snapshots[2])
    validation_df = streams.stream_guarded_changes(spark, input_paths, guard_dir)
    assert_rows(validation_df, changes.guard_changes(spark, input_paths))


def test_stream_skips_overwritten_log_and_rejects_source_change(spark, messy, tmp_path):
    log = changes.read_snapshot_and_feed(spark, messy.path)[1]
    folder = str(tmp_path / "audited")
    source = Output(spark, tmp_path / "feed").publish(employee_changes=log)
    source.publish(employee_changes=log.filter("op = 'Insert'"))
    audit_df = streams.stream_audit(spark, f"{source.path},{messy.path}", folder)
    assert_rows(audit_df, changes.name_audit(log.filter("op = 'Insert'")))

    source.publish(employee_changes=log)
    for input_paths in (messy.path, f"{source.path},{messy.path}"):
        with pytest.raises(ValueError, match="follows another log"):
            streams.stream_audit(spark, input_paths, folder)


def test_capture_is_idempotent_but_records_recurring_changes(
    spark, snapshots, tmp_path
):
    old, new, _ = snapshots
    runs = [(old, new, 1), (old, new, 9), (new, old, 2), (old, new, 1), (old, new, 3)]
    sizes = {
        captures.capture(*pair, tmp_path, time=f"2025-04-0{n}").count()
        for *pair, n in runs
    }
    (size,), read = sizes, Output(spark, tmp_path).read
    captures_df = read("captures").select("capture_no", dayofmonth("ts"), "last_seq")
    assert_rows(captures_df, [(n, n, n * size) for n in (1, 2, 3)])
    assert_rows(read(captures.FEED).select("seq"), zip(range(1, 3 * size + 1)))


@pytest.mark.parametrize("key", ["id * 1000 - 5000", "string(id)"])
def test_only_changed_key_ranges_are_shuffled(spark, configure, key):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def build_snapshot(df, swap_ids):
        """Build a snapshot with a value and a null swapped in the rows given by `swap_ids`."""
        columns = (
            f"if(id = {swap_ids[0]}, 'x', NULL) a",
            f"if(id = {swap_ids[0]}, NULL, 'x') b",
        )
        array_expr = f"if(id = {swap_ids[1]}, array(1, NULL), array(NULL, 1)) c"
        return materialize(df.selectExpr(f"{key} AS k", *columns, array_expr))

    before = build_snapshot(spark.range(50_000), (-1, -1))
    after = build_snapshot(spark.range(1, 50_001), (20_000, 30_000))
    capture_args = "k", lit("ANA"), lit("2025-04-01").cast("timestamp_ntz")
    full_diff_df = replicas.capture_changes(before, after, *capture_args)
    configure({digests.MIN_DIGEST_BYTES_SETTING: 0})
    assert_rows(replicas.capture_changes(before, after, *capture_args), full_diff_df)
    old, new = digests.prune_matching_ranges(before, after, "k")
    assert full_diff_df.count() == 4
    assert (
        Run(old.join(new, "k", "full")).shuffled_rows
        < 4 * 2 * 2 * digests.ROWS_PER_RANGE
    )


def test_capture_metadata_is_written_without_scanning_feed(
    spark, snapshots, tmp_path, monkeypatch
):
    runs = []
    original_start_write = Release._start_write

    def record_write(release, name, table, df):
        if name == "captures":
            runs.append(Run(df))
        original_start_write(release, name, table, df)

    monkeypatch.setattr(Release, "_start_write", record_write)
    captures.capture(*snapshots[:2], tmp_path)
    assert [run.scans for run in runs] == [[]]

    read = Output(spark, tmp_path).read
    payload_df = read(captures.FEED).select("old_id", "new_id", "old_row", "new_row")
    totals_df = payload_df.agg(count("*"), bit_xor(digests.row_hash(payload_df.schema)))
    assert_rows(read("captures").select("last_seq", "digest"), totals_df.collect())


@pytest.mark.parametrize("min_digest_bytes", [0, digests.DEFAULT_MIN_DIGEST_BYTES])
def test_capture_handles_empty_and_identical_snapshots(
    spark, snapshots, tmp_path, configure, min_digest_bytes
):
    configure({digests.MIN_DIGEST_BYTES_SETTING: min_digest_bytes})
    full, empty = snapshots[0], snapshots[0].limit(0)
    runs = [(empty, empty, 1), (empty, full, 2), (full, full, 3), (full, full, 3)]
    sizes = [
        captures.capture(*pair, tmp_path, time=f"2025-04-0{n}").count()
        for *pair, n in runs
    ]
    size = full.count()
    captures_df = Output(spark, tmp_path).read("captures")
    assert sizes == [0, size, 0, 0]
    assert_rows(
        captures_df.select("capture_no", "first_seq", "last_seq", isnull("digest")),
        [(1, 1, 0, True), (2, 1, size, False), (3, size + 1, size, True)],
    )


def test_append_new_rows_deduplicates_without_per_table_subqueries(
    spark, table, tmp_path, monkeypatch
):
    transforms = {
        "all": lambda log: log,
        "named": lambda log: log.filter("name IS NOT NULL"),
    }
    output = Output(spark, tmp_path / "out")
    runs = record_writes(monkeypatch)
    first_batch = [(1, None), (5, "e"), (5, "e"), (None, "x")]
    for rows in (
        first_batch,
        [],
        [(None, "y")],
        [(1, None), (3, "c"), (5, "e"), (7, None)],
    ):
        batch_df = materialize(table("seq bigint, name string", rows))
        runs.clear()
        with output.release() as release:
            append_new_rows(batch_df, release, transforms)

    named_rows = [(3, "c"), (5, "e"), (None, "x"), (None, "y")]
    assert_rows(output.read("named"), named_rows)
    assert_rows(output.read("all"), [*named_rows, (1, None), (7, None)])
    scans = [scan for run in runs for scan in run.scans_of(output.path)]
    assert len(scans) == 2 and not any(
        "subquery" in scan.description.lower() for scan in scans
    )
