"""Tests for reading JSON Lines files and tables published by upstream jobs."""

import pytest
from pyspark.sql.types import StructType

from changeflow.sources.documents import read_json_lines
from changeflow.sources.output import Output
from changeflow.sources.tables import SCHEMAS, scan_table
from tests.support.datasets import assert_rows


def test_json_lines_are_parsed_or_flagged_with_error_status(spark, tmp_path):
    # Synthetic documents; three are intentionally invalid.
    lines = [
        '{"scores": {"math": 85}, "name": "An\\u00e1", "_id": 1, "note": []}',
        '{"_id": 2, "age": "20"}',
        '{"_id": "3"}',
        '{"_id": 4, "na',
    ]
    path = tmp_path / "students.jsonl"
    path.write_text("\n".join(lines))
    parsed_df = read_json_lines(
        spark, str(path), StructType.fromDDL(SCHEMAS["students"])
    )
    rejected = [(status, None) for status in ("bad_type", "bad_id", "malformed")]
    expected = [("ok", (1, "Aná", None, (85, None))), *rejected]
    numbered_rows = [
        (path.name, line_no, *row) for line_no, row in enumerate(expected, 1)
    ]
    assert_rows(parsed_df.drop("body"), numbered_rows)


def test_upstream_outputs_take_precedence_over_input_folder(
    spark, table, messy, tmp_path
):
    published = table(
        "note string, department_id int, department_name string", [("", 1, "New")]
    )
    Output(spark, tmp_path).publish(departments=published)
    input_paths = f"{tmp_path},{messy.path}"
    expected = table(
        "department_id bigint, department_name string, note string", [(1, "New", "")]
    )
    assert_rows(scan_table(spark, input_paths, "departments"), expected)
    assert_rows(scan_table(spark, input_paths, "accounts"), messy.arrow("accounts"))


def test_invalid_upstream_output_path_raises(spark, messy, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_table(spark, f"{tmp_path},{messy.path}", "departments")


@pytest.mark.parametrize(
    ("ddl", "missing"),
    [
        ("value string", "_id"),
        (SCHEMAS["students"].replace("math", "art"), "scores.math"),
    ],
)
def test_upstream_table_with_missing_column_raises(
    spark, table, tmp_path, ddl, missing
):
    Output(spark, tmp_path).publish(students=table(ddl, []))
    with pytest.raises(ValueError, match=f"lacks {missing}"):
        scan_table(spark, f"{tmp_path},input", "students")
