"""Test that a job's published output can be used directly as input to downstream jobs."""

import pytest
from pyspark.errors import SparkRuntimeException

from changeflow.plans import (
    books,
    captures,
    changes,
    school,
    staff,
    transactions,
    transactions_sql,
)
from changeflow.sources.output import Output
from changeflow.sources.tables import scan_table
from tests.support.datasets import assert_rows


def test_search_never_uses_index_of_another_catalog(spark, make_dataset, tmp_path):
    old = make_dataset(books=[{"_id": 1, "title": "Road"}])
    new = make_dataset(
        books=[{"_id": 1, "title": "Desert"}, {"_id": 2, "title": "New Road"}]
    )
    index_dir = str(tmp_path)
    assert_rows(books.index_and_search(spark, old.path, index_dir), [(1, "Road", None)])
    with pytest.raises(ValueError, match="no index of this catalog"):
        books.text_search(spark, new.path, index_dir=index_dir)
    for _ in range(2):
        assert_rows(
            books.index_and_search(spark, new.path, index_dir), [(2, "New Road", None)]
        )
    assert Output(spark, index_dir).version == 2


def test_indexed_search_of_edited_catalog_matches_unindexed_search(
    spark, messy, tmp_path
):
    books.book_catalog_job(spark, messy.path, str(tmp_path))
    edited_path = f"{tmp_path},{messy.path}"
    indexed_result = books.text_search(spark, edited_path, index_dir=str(tmp_path))
    assert_rows(indexed_result, books.text_search(spark, edited_path))


def test_export_does_not_change_courses_for_downstream_job(spark, messy, tmp_path):
    school.export_courses(spark, messy.path, str(tmp_path))
    chained_result = school.courses_with_student(spark, f"{tmp_path},{messy.path}")
    assert_rows(chained_result, school.courses_with_student(spark, messy.path))


def test_captured_feed_works_with_backup_validation_and_audit_jobs(
    spark, messy, tmp_path
):
    later_dir = str(tmp_path / "later")
    capture_dir = str(tmp_path / "captured")
    later_snapshot = changes.sync_replica(spark, messy.path)
    Output(spark, later_dir).publish(employees=later_snapshot)
    options = {"later_dir": f"{later_dir},{messy.path}", "audit": True}
    captures.compare_snapshots(spark, messy.path, capture_dir, **options)

    input_path = f"{capture_dir},{messy.path}"
    read = Output(spark, capture_dir).read
    assert_rows(changes.sync_replica(spark, input_path), later_snapshot)
    assert_rows(
        changes.employee_change_job(spark, input_path).drop("last_seq"), read("backup")
    )
    error_cols = ["seq", "error_code", "message"]
    rejected = (
        changes.guard_changes(spark, input_path).filter("rejected").select(*error_cols)
    )
    assert_rows(read("quarantine").select(*error_cols), rejected)
    audit = changes.table_audit_job(spark, input_path).join(
        rejected, "seq", "left_anti"
    )
    assert_rows(read("audit"), audit.select(*read("audit").columns))
    assert not rejected.isEmpty() and not audit.isEmpty()


def test_repeated_bulk_insert_reports_duplicate_ids(spark, messy, tmp_path):
    first = school.insert_documents(spark, messy.path, str(tmp_path))
    second = school.insert_documents(spark, f"{tmp_path},{messy.path}")
    assert not first.filter("status = 'inserted'").isEmpty()
    assert_rows(second, first.replace("inserted", "duplicate", "status"))


def test_second_load_quarantines_duplicates_without_losing_documents(
    spark, messy, tmp_path
):
    times = sorted(request.ts for request in messy.rows("doc_inserts"))
    school.collection_load_job(
        spark, messy.path, str(tmp_path), cut=str(times[len(times) // 2])
    )
    read_first, read_second = (
        Output(spark, tmp_path / f"load_{n}").read for n in (1, 2)
    )
    rejected = read_second("quarantine").join(read_first("added"), "seq")
    assert_rows(
        rejected.groupBy("status").count(), [("duplicate", read_first("added").count())]
    )
    assert read_second("added").count() + read_second("quarantine").count() == len(
        times
    )
    for name in school.COLLECTIONS:
        assert read_second(name).dtypes == scan_table(spark, messy.path, name).dtypes


def test_declared_width_is_enforced_on_later_loads(spark, table, messy, tmp_path):
    validation_df = staff.enforce_stored_width(
        spark, messy.path, str(tmp_path), width=3
    )
    df = table(
        "employee_id bigint, test_col string", [(-1, "äöü"), (-2, "abc "), (-3, None)]
    )
    staff.load_employees(df, str(tmp_path))
    staff.load_employees(df.drop("test_col").limit(0), str(tmp_path))
    staff.load_employees(df.filter("employee_id = -2"), str(tmp_path))

    output = Output(spark, tmp_path)
    employees = output.read("employees")
    num_appended = validation_df.filter("status = 'appended'").count()
    assert employees.count() == len(messy.rows("employees")) + num_appended + 2
    initial_rejects = [
        (*row[:3], "test_col")
        for row in validation_df.filter("status = 'too_long'").collect()
    ]
    assert initial_rejects
    assert_rows(
        output.read("quarantine"), [*initial_rejects, (None, -2, "abc ", "test_col")]
    )
    with pytest.raises(
        SparkRuntimeException, match="at most 3"
    ), output.release() as release:
        release.append("employees", employees.fillna({"test_col": "four"}))


@pytest.mark.parametrize("ids", [7, "7", " 7,7", [7]])
def test_accepts_single_id_as_int_string_or_list(spark, make_dataset, ids):
    data = make_dataset(
        employees=[{"employee_id": key, "department_id": 5} for key in (7, 8)]
    )
    result = staff.employee_by_id(spark, data.path, ids=ids)
    assert_rows(result, [(7, "ok", None, None, None, "no_data_found", None)])


def test_committed_inserts_create_bonuses_and_deletes_are_archived(
    spark, messy, tmp_path
):
    transactions.transaction_audit_job(spark, messy.path, str(tmp_path))
    audit_sql = transactions_sql.COMMITTED_AUDIT
    read = Output(spark, tmp_path).read
    bonuses_sql = f"""
        SELECT seq, emp_id AS employee_id, round(new_salary * 0.1)::BIGINT AS bonus,
               ts AS bonus_date
        FROM ({audit_sql}) WHERE operation = 'Insert'
    """
    deleted_sql = f"""
        SELECT seq, emp_id, old_name AS emp_name, old_salary AS salary, actor AS deleted_by,
               ts AS deleted_on
        FROM ({audit_sql}) WHERE operation = 'Delete'
    """
    assert_rows(read("bonuses"), messy.sql(bonuses_sql))
    assert_rows(read("deleted_employees"), messy.sql(deleted_sql))
