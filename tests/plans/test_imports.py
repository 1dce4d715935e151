"""Test that JSON imports into a collection preserve every field. All documents are synthetic."""

import json

from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from changeflow.operators.shapes import discover_fields
from changeflow.plans import school
from changeflow.sources.documents import get_extra_field, read_lines, to_json_lines
from changeflow.sources.output import Output
from changeflow.sources.tables import scan_table
from tests.support import models
from tests.support.datasets import assert_rows


def test_line_numbers_continue_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        "a b+c%.jsonl": [f"{n}\r" * (n % 7) for n in range(400)],
        "z.jsonl": ["", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_import_and_later_loads_preserve_all_fields(spark, make_dataset, tmp_path):
    nested_doc = {
        "_id": 2,
        "scores": {"math": 1, "art": [7, None]},
        "Name": {"a.b": 1.5},
        "age": 3,
    }
    flat_doc = {"_id": 3, "status": "away"}
    request_doc = {"_id": 4, "origin": {"desk": 9}, "note": None}
    rejected = {
        "duplicate": '{"_id": 1}',
        "malformed": "",
        "bad_type": '{"_id": 5, "status": 5}',
    }
    json_dir, snapshot_dir, import_dir, load_dir = (tmp_path / name for name in "abcd")
    json_dir.mkdir()
    (json_dir / "1.jsonl").write_text(
        "\n".join([*rejected.values(), json.dumps(nested_doc)])
    )
    (json_dir / "2.jsonl").write_text(f'{{"_id": 2}}\n{json.dumps(flat_doc)}\n')
    request = {"seq": 1, "collection_name": "students", "body": json.dumps(request_doc)}
    data = make_dataset(students=[{"_id": 1}], doc_inserts=[request])
    students = scan_table(spark, data.path, "students").withColumn(
        "status", lit("active")
    )
    Output(spark, snapshot_dir).publish(students=students)

    result = school.import_documents(
        spark, f"{snapshot_dir},{data.path}", import_dir, path=str(json_dir)
    )
    sources = [(1, None, None), (2, "1.jsonl", 4), (3, "2.jsonl", 2)]
    assert_rows(result.select("_id", "file_name", "line_no"), sources)
    expected_quarantine = [
        ("1.jsonl", n, *line) for n, line in enumerate(rejected.items(), 1)
    ]
    expected_quarantine.append(("2.jsonl", 1, "duplicate", '{"_id": 2}'))
    assert_rows(Output(spark, import_dir).read("quarantine"), expected_quarantine)

    school.load_collections(spark, f"{import_dir},{data.path}", load_dir)
    students = Output(spark, load_dir).read("students")
    exported = [
        json.loads(line) for (line,) in to_json_lines(students.orderBy("_id")).collect()
    ]
    assert exported == [
        {"_id": 1, "status": "active"},
        nested_doc,
        flat_doc,
        request_doc,
    ]
    assert_rows(
        students.filter(get_extra_field("origin.desk", LongType()) == 9)[["_id"]],
        [(4,)],
    )
    statuses = (
        school.load_documents(spark, data.path, path=str(json_dir))
        .groupBy("status")
        .count()
    )
    assert_rows(statuses, [("ok", 5), ("malformed", 1)])


def test_fields_are_discovered_at_any_depth(table):
    bodies = [
        '{"a.b": 1, "a": {"b": 2, "": [[], [null, 1.0, -0, 1e2, "[{"]]}, "\\u00e9": true}',
        "[" * 200 + "9223372036854775808" + "]" * 200,
        *("7", '"text"', "null", "", " ", None, "{} {}", "[1,]"),
    ]
    rows = [(seq, None, body) for seq, body in enumerate(bodies)]
    result = discover_fields(
        table("seq bigint, name string, body string", rows), ["name"]
    )
    assert_rows(result, models.document_fields(rows))
