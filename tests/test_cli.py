"""Tests for the command-line interface."""

import pytest

from changeflow import cli
from changeflow.plans import changes_sql
from changeflow.plans.catalog import all_plans
from changeflow.sources.output import Output
from tests.support.datasets import assert_rows


@pytest.mark.parametrize("name", [None, "text_search"])
def test_help_does_not_require_spark_session(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"] if name else ["--help"])
    stdout = capsys.readouterr().out
    assert exc_info.value.code == 0
    assert all(
        word in stdout for word in (["--text", "--index-dir"] if name else all_plans())
    )


def test_previews_query_when_output_is_omitted(messy, capsys):
    cli.main(["count_books", "--input", messy.path])
    assert "with_year" in capsys.readouterr().out


def test_publishes_query_under_its_name_with_typed_options(spark, messy, tmp_path):
    cli.main(
        ["skip_rows", "--input", messy.path, "--output", str(tmp_path), "--count", "58"]
    )
    published_df = Output(spark, tmp_path).read("skip_rows")
    assert_rows(published_df, messy.sql("FROM books ORDER BY _id OFFSET 58"))


def test_job_reads_upstream_job_output(spark, messy, tmp_path):
    upstream_dir = str(tmp_path / "changed")
    output_dir = str(tmp_path / "trimmed")
    cli.main(["employee_change_job", "--input", messy.path, "--output", upstream_dir])
    cli.main(
        [
            "delete_where",
            "--input",
            f"{upstream_dir},{messy.path}",
            "--output",
            output_dir,
        ]
    )
    expected_sql = f"""
        SELECT * EXCLUDE (last_seq) FROM ({changes_sql.EMPLOYEES_AFTER_ACCEPTED_CHANGES})
        WHERE coalesce(salary, 0) <= 10000
    """
    assert_rows(Output(spark, output_dir).read("employees"), messy.sql(expected_sql))


def test_compare_snapshots_detects_changes(spark, messy, make_dataset, tmp_path):
    deleted, updated, *unchanged = messy.arrow("employees").to_pylist()
    later = make_dataset(
        employees=[{**updated, "email": "moved"}, {"employee_id": 500}, *unchanged]
    )
    path_args = [
        "--input",
        messy.path,
        "--later-dir",
        later.path,
        "--output",
        str(tmp_path),
    ]
    cli.main(["compare_snapshots", *path_args])
    assert_rows(
        Output(spark, tmp_path)
        .read("employee_changes")
        .select("op", "old_id", "new_id"),
        [
            ("Delete", deleted["employee_id"], None),
            ("Update", updated["employee_id"], updated["employee_id"]),
            ("Insert", None, 500),
        ],
    )
