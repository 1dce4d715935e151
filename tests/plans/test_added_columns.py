"""Test that a column added to a table is preserved by every job that rewrites the table."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import VarcharType

from changeflow.operators.lineage import propagate_key_changes
from changeflow.operators.mutations import update_where
from changeflow.plans import (
    books,
    changes,
    salaries,
    school,
    staff,
    streams,
    transactions,
    transfers,
)
from changeflow.sources.output import Output
from changeflow.sources.schemas import declare_column, widths
from changeflow.sources.tables import SNAPSHOTS, scan_table
from tests.plans.test_against_models import EXPECTED as MODELS
from tests.plans.test_against_sql import EXPECTED as SQL
from tests.support import models
from tests.support.datasets import assert_rows, to_tuples

BADGE = declare_column("badge", VarcharType(5))

REWRITTEN_TABLES = {
    staff.hire_intake_job: ["employees", "departments"],
    staff.insert_missing_departments: ["departments"],
    staff.numbered_insert_job: ["employees"],
    staff.append_rows: ["employees"],
    staff.add_column: ["employees"],
    staff.update_where: ["employees"],
    staff.delete_where: ["employees"],
    staff.cluster_table: ["employees"],
    salaries.salary_review_job: ["employees"],
    salaries.commission_raise: ["employees"],
    school.student_records_job: ["students"],
    school.course_records_job: ["courses"],
    school.load_collections: school.COLLECTIONS,
    school.insert_documents: school.COLLECTIONS,
    books.book_catalog_job: ["books"],
    books.find_and_modify: ["books"],
    transfers.transfer_settlement_job: ["accounts"],
}


@pytest.fixture(scope="module")
def badged(spark, messy, tmp_path_factory):
    """Return an input path where every snapshot has a `badge` column derived from its key."""
    tables = {name: scan_table(spark, messy.path, name) for name in SNAPSHOTS}
    for name, df in tables.items():
        badge = concat(lit("#"), df[0]).alias(BADGE.name, metadata=BADGE.metadata)
        tables[name] = df.select("*", badge)
    return f"{Output(spark, tmp_path_factory.mktemp('badged')).publish(**tables).path},{messy.path}"


@pytest.mark.parametrize("job", REWRITTEN_TABLES)
def test_rewrite_preserves_values_and_width(spark, messy, badged, tmp_path, job):
    job(spark, badged, str(tmp_path))
    for name in REWRITTEN_TABLES[job]:
        df = scan_table(spark, f"{tmp_path},no-input", name)
        rows = to_tuples(df.select(df[0], "badge"))
        retained_keys = {key for key, _ in rows} & set(messy.arrow(name)[0].to_pylist())
        assert retained_keys and {row for row in rows if row[1]} == {
            (key, f"#{key}") for key in retained_keys
        }
        assert widths(df.schema)["badge"] == 5


@pytest.mark.parametrize(
    "job",
    [changes.apply_changes, changes.employee_change_job, streams.stream_replica],
)
def test_carries_values_forward_when_change_feed_lacks_column(
    spark, messy, badged, job
):
    feed = messy.rows("employee_changes")
    if job is changes.employee_change_job:
        validation_results = messy.sql(SQL[changes.guard_changes]).to_pylist()
        accepted_seqs = {
            row["seq"] for row in validation_results if not row["rejected"]
        }
        feed = [change for change in feed if change.seq in accepted_seqs]
    badges = {row.employee_id: f"#{row.employee_id}" for row in messy.rows("employees")}
    result = job(spark, badged)
    assert_rows(
        result.select("employee_id", "badge"),
        models.carry_forward_values(badges, feed).items(),
    )
    assert_rows(result.drop("badge"), messy.sql(SQL[job]))
    assert widths(result.schema) == {"badge": 5}


def test_replay_preserves_values_until_delete_is_committed(spark, messy, badged):
    log = models.replay_transactions(messy).changes
    deleted_ids = {
        row.emp_id for row in log if row.status == "committed" and row.op == "Delete"
    }
    retained_ids = {row.employee_id for row in messy.rows("employees")} - deleted_ids
    result = transactions.transaction_replay_job(spark, badged)
    assert_rows(
        result["emp_id", "badge"].dropna(), [(key, f"#{key}") for key in retained_ids]
    )
    assert_rows(
        result.drop("badge"), messy.sql(SQL[transactions.transaction_replay_job])
    )
    assert widths(result.schema) == {"badge": 5}


@pytest.mark.usefixtures("tiny_slices")
def test_propagates_values_through_reused_hot_key(table):
    swaps = [(1, 0), (2, 1), (3, 2), (0, 3)] * 7
    key_changes = [*swaps, (4, 5), (None, 4), (6, None), (6, 6), (7, 7), (9, 8)]
    rows = [(seq, *change) for seq, change in enumerate(key_changes)]
    feed = table("seq bigint, old_id bigint, new_id bigint", rows + rows[::3])
    values = table("id bigint, value string", list(enumerate("abcdefgh", 1)))
    assert_rows(
        propagate_key_changes(values, feed, "id"), zip([1, 2, 3, 5, 7], "bcadg")
    )


@pytest.mark.parametrize(
    "job",
    [
        changes.replica_drift_check,
        salaries.raise_cost_by_department,
        staff.join_departments,
        staff.employee_by_id,
        school.export_courses,
    ],
)
def test_added_column_does_not_affect_reports(spark, messy, badged, job):
    assert_rows(
        job(spark, badged), messy.sql(SQL[job]) if job in SQL else MODELS[job](messy)
    )


def test_next_load_preserves_field_set_by_update(spark, messy, tmp_path):
    edited = school.student_records_job(spark, messy.path, str(tmp_path / "edited"))
    school.load_collections(
        spark, f"{tmp_path / 'edited'},{messy.path}", str(tmp_path / "loaded")
    )
    students = Output(spark, tmp_path / "loaded").read("students")
    assert_rows(
        students.filter("status = 'active'").select("_id"), edited.select("_id")
    )


def test_update_exceeding_added_column_width_fails(spark, badged, tmp_path):
    employees = scan_table(spark, badged, "employees")
    with pytest.raises(SparkRuntimeException, match="badge holds at most 5"):
        updated = update_where(employees, col("salary") > 0, {"badge": "123456"})
        Output(spark, tmp_path).publish(employees=updated)
