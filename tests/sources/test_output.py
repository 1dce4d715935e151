"""Tests that tables are published atomically and existing data files are immutable."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StringType

from changeflow.sources.output import Output
from changeflow.sources.scratch import (
    SHARED_MOUNT_SETTING,
    ScratchTable,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support.datasets import assert_rows


def data_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("part-*")}


def test_failed_write_keeps_all_tables_at_previous_version(spark, tmp_path):
    output = Output(spark, tmp_path).publish(
        debits=spark.range(1), credits=spark.range(1)
    )
    failing_df = spark.range(2).filter(assert_true(col("id") == 0).isNull())
    with pytest.raises(SparkRuntimeException):
        output.publish(debits=spark.range(2), credits=failing_df)

    reopened = Output(spark, tmp_path)
    assert [reopened.read(name).count() for name in ("debits", "credits")] == [1, 1]
    reopened.publish(debits=spark.range(3), credits=spark.range(3))
    assert [reopened.read(name).count() for name in ("debits", "credits")] == [3, 3]


def test_table_can_be_overwritten_from_its_previous_version(spark, tmp_path):
    output = Output(spark, tmp_path).publish(numbers=spark.range(2))
    previous_df = output.read("numbers")
    output.publish(numbers=previous_df.select((col("id") + 10).alias("id")))
    assert_rows(output.read("numbers"), [(10,), (11,)])
    assert_rows(previous_df, [(0,), (1,)])


def test_add_column_and_append_do_not_rewrite_existing_files(spark, table, tmp_path):
    output = Output(spark, tmp_path).publish(people=spark.range(2))
    original_files = data_files(tmp_path)
    with output.release() as release:
        release.add_column("people", "name", StringType())
        release.append("people", table("name string, id bigint", [("Ana", 2)]))

    assert original_files.items() <= data_files(tmp_path).items()
    assert_rows(
        Output(spark, tmp_path).read("people"), [(0, None), (1, None), (2, "Ana")]
    )


def test_append_rejects_schema_mismatch(spark, table, tmp_path):
    output = Output(spark, tmp_path).publish(people=spark.range(2))
    with pytest.raises(ValueError, match="people holds"), output.release() as release:
        release.append("people", table("id string", [("2",)]))


def test_append_with_schema_evolution_adds_columns_and_nested_fields(
    spark, table, tmp_path
):
    output = Output(spark, tmp_path).publish(
        t=table("a int, s struct<x int>", [(1, (2,))])
    )
    with output.release() as release:
        release.append(
            "t", table("s struct<y int>, b int", [((3,), 4), (None, 5)]), widen=True
        )
    assert_rows(
        output.read("t"), [(1, (2, None), None), (None, (None, 3), 4), (None, None, 5)]
    )


def test_accumulate_compacts_folders_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("changeflow.sources.output.FOLDERS_PER_MERGE", 2)
    folder_counts = []
    for number in range(10):
        output = Output(spark, tmp_path)
        with output.release() as release:
            release.accumulate(
                "numbers", spark.range(number, number + 1, numPartitions=1)
            )
        folder_counts.append(len(output.tables["numbers"].folders))
    assert folder_counts == [1, 2, 2, 3, 2, 3, 3, 4, 2, 3]
    assert_rows(output.read("numbers"), [(number,) for number in range(10)])


def test_upsert_keeps_latest_rows_and_compacts_deltas_into_base(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("changeflow.sources.layouts.MIN_BUCKETS", 1)
    expected, folder_counts = {}, []
    for step in range(8):
        rows = (
            [(key, 0, False) for key in range(400)] if step == 0 else [(1, step, False)]
        )
        rows.append((1_000, 0, False) if step == 0 else (step + 1, None, True))
        expected |= {key: value for key, value, _ in rows}
        with Output(spark, tmp_path).release() as release:
            release.upsert(
                "t", table("id int, n int, _deleted boolean", rows).coalesce(1), "id"
            )
        output = Output(spark, tmp_path)
        assert_rows(
            output.read("t"), [row for row in expected.items() if row[1] is not None]
        )
        folder_counts.append(len(output.tables["t"].folders))
    assert folder_counts[:3] == [1, 2, 3] and 1 in folder_counts[3:]


def test_stale_concurrent_writer_is_rejected(spark, tmp_path):
    stale_writer = Output(spark, tmp_path)
    Output(spark, tmp_path).publish(numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.publish(numbers=spark.range(2))
    assert Output(spark, tmp_path).read("numbers").count() == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert materialize(outer_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_path_on_cluster_warns_unless_declared_shared(recwarn):
    conf = {"spark.checkpoint.dir": "file:///mnt/scratch", SHARED_MOUNT_SETTING: "true"}
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn"))
    assert get_shared_folder(session) == "file:///mnt/scratch" and not recwarn
    del conf[SHARED_MOUNT_SETTING]
    with pytest.warns(UserWarning, match="mounted on every machine"):
        get_shared_folder(session)


def test_scratch_table_deletes_files_on_replace_and_exit(spark):
    def files_exist(files):
        return all(Path(urlparse(file).path).exists() for file in files)

    with ScratchTable(spark) as scratch_table:
        first_df = scratch_table.replace(spark.range(3))
        second_df = scratch_table.replace(first_df.filter("id > 0"))
        assert second_df.count() == 2 and not files_exist(first_df.inputFiles())
    assert not files_exist(second_df.inputFiles())
