"""Tests for the additional tables that jobs publish alongside their main result."""

from collections import Counter

import pytest

from changeflow.plans import (
    books,
    books_sql,
    changes,
    changes_sql,
    operations,
    operations_sql,
    salaries,
    salaries_sql,
    school,
    staff,
    staff_sql,
    transactions,
    transactions_sql,
    transfers,
)
from changeflow.sources.output import Output
from tests.support import models
from tests.support.datasets import assert_rows, to_tuples


@pytest.fixture
def run(spark, messy, tmp_path):
    """Provide a function that runs a job on the messy dataset and returns its output reader."""

    def run_job(job, **options):
        job(spark, messy.path, str(tmp_path), **options)
        return Output(spark, tmp_path).read

    return run_job


def test_table_audit_is_idempotent(run, messy):
    run(changes.table_audit_job)
    read = run(changes.table_audit_job)
    assert_rows(read("audit"), messy.sql(changes_sql.DESCRIBED_NAME_AUDIT))
    assert_rows(read("backup"), messy.sql(changes_sql.EMPLOYEES_AFTER_ALL_CHANGES))
    assert_rows(read("statement_totals"), messy.sql(changes_sql.STATEMENT_ROW_COUNTS))


def test_rejected_statements_are_quarantined_and_excluded_from_derived_tables(
    run, messy
):
    read = run(changes.employee_change_job)
    rejected = f"""(
        SELECT seq, error_code, message FROM ({changes_sql.SALARY_CAP_RESULTS}) WHERE rejected
    )"""
    assert_rows(
        read("quarantine").select("seq", "error_code", "message"), messy.sql(rejected)
    )
    derived_queries = {
        "bonuses": changes_sql.HIRE_BONUSES,
        "deleted_employees": changes_sql.DELETED_EMPLOYEES,
    }
    for name, sql in derived_queries.items():
        assert_rows(
            read(name), messy.sql(f"FROM ({sql}) ANTI JOIN {rejected} USING (seq)")
        )


def test_governance_logs_contain_exactly_the_flagged_requests(run, messy):
    read = run(operations.ddl_governance_job)
    conditions = {
        "schema_audit": "in_schema_audit",
        "audit_log": "in_audit_log",
        "drop_log": "in_drop_log",
        "refused": "refusal_code IS NOT NULL",
        "quarantine": "event = 'DROP' AND refusal_code IS NULL AND NOT in_drop_log",
    }
    for name, condition in conditions.items():
        expected = messy.sql(
            f"SELECT seq FROM ({operations_sql.SCHEMA_REQUEST_RESULTS}) WHERE {condition}"
        )
        assert expected.num_rows
        assert_rows(read(name).select("seq"), expected)


def test_hire_intake_publishes_employees_departments_and_quarantine(run, messy):
    read = run(staff.hire_intake_job)
    columns = ["employee_id", "email", "hire_date", "job_id", "salary", "department_id"]
    outcomes = staff_sql.HIRE_OUTCOMES
    hired = f"SELECT {', '.join(columns)} FROM ({outcomes}) WHERE outcome = 'inserted'"
    departments = f"SELECT department_id FROM departments UNION SELECT department_id FROM ({hired})"
    rejected = (
        f"SELECT seq, outcome AS status FROM ({outcomes}) WHERE status <> 'inserted'"
    )

    all_employees = messy.sql(
        f"{hired} UNION ALL SELECT {', '.join(columns)} FROM employees"
    )
    assert_rows(read("employees").select(*columns), all_employees)
    department_ids = messy.sql(f"FROM ({departments}) WHERE department_id IS NOT NULL")
    assert_rows(read("departments").select("department_id"), department_ids)
    assert_rows(read("quarantine").select("seq", "status"), messy.sql(rejected))


@pytest.mark.parametrize(("safe_ids", "column"), [(False, "new_id"), (True, "safe_id")])
def test_numbered_insert_uses_selected_id_column(run, messy, safe_ids, column):
    read = run(staff.numbered_insert_job, safe_ids=safe_ids)
    expected = f"""
        SELECT employee_id, last_name, job_id FROM employees
        UNION ALL SELECT {column}, last_name, NULL FROM ({staff_sql.ASSIGNED_IDS})
    """
    assert_rows(
        read("employees").select("employee_id", "last_name", "job_id"),
        messy.sql(expected),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (salaries.salary_review_job, salaries_sql.REVIEWED_SALARIES),
        (salaries.banded_raise, salaries_sql.BANDED_RAISES),
        (salaries.commission_raise, salaries_sql.COMMISSION_RAISES),
    ],
    ids=["review", "banded", "commission"],
)
def test_raise_jobs_update_only_salary(run, messy, job, sql):
    expected = f"""
        SELECT e.* REPLACE (new_salary AS salary) FROM employees e JOIN ({sql}) USING (employee_id)
    """
    assert_rows(run(job)("employees"), messy.sql(expected))


def test_reports_are_plain_text_files(run, messy, tmp_path):
    run(salaries.report_lines)
    written_lines = [
        (department, line)
        for department in (50, 90)
        for file in tmp_path.glob(f"report_{department}/*/*.txt")
        for line in file.read_text().splitlines()
    ]
    expected = messy.sql(
        f"SELECT department_id, line FROM ({salaries_sql.REPORT_LINES})"
    )
    assert sorted(written_lines) == sorted(to_tuples(expected))


@pytest.mark.parametrize(
    ("job", "collection"),
    [(school.student_records_job, "students"), (school.course_records_job, "courses")],
)
def test_rejected_documents_are_quarantined_unchanged(run, messy, job, collection):
    existing_ids = {row._id for row in messy.rows(collection)}
    rejected = []
    for request in [
        r for r in messy.rows("doc_inserts") if r.collection_name == collection
    ]:
        status, document = models.parse_body(
            request.body, models.COLLECTION_TYPES[collection]
        )
        if status == "ok" and document["_id"] not in existing_ids:
            existing_ids.add(document["_id"])
        else:
            rejected.append(
                (request.seq, "duplicate" if status == "ok" else status, request.body)
            )
    assert_rows(run(job)("quarantine"), rejected)


def test_every_document_is_inserted_or_quarantined(run, messy):
    read = run(school.insert_ordered_batches)
    bodies = {request.seq: request.body for request in messy.rows("doc_inserts")}
    target_tables = {
        seq: f"new_{collection}" if status == "inserted" else "quarantine"
        for seq, _, collection, _, status in models.bulk_insert(messy, ordered=True)
    }
    for name in set(target_tables.values()):
        expected = [
            (seq, bodies[seq])
            for seq, target in target_tables.items()
            if target == name
        ]
        assert_rows(read(name).select("seq", "body"), expected)


def test_catalog_is_aggregated_before_edits_and_indexed_after(run, messy):
    read = run(books.book_catalog_job)
    assert_rows(read("counts"), messy.sql(books_sql.BOOK_COUNTS))
    assert_rows(read("average_year"), messy.sql(books_sql.AVERAGE_PUBLICATION_YEAR))
    assert_rows(read("genres"), messy.sql(books_sql.RANKED_GENRES))
    modified = messy.sql(f"SELECT action, _id, genre FROM ({books_sql.MODIFIED_BOOKS})")
    assert_rows(read("modified").select("action", "_id", "genre"), modified)
    postings = Counter(
        (term, book._id)
        for book in read("books").collect()
        for term in models.terms(book.title) + models.terms(book.author)
    )
    assert_rows(
        read("text_index"), [(*posting, tf) for posting, tf in postings.items()]
    )


def test_uncommitted_changes_are_published_with_status(run, messy):
    read = run(transactions.transaction_replay_job)
    for name, statuses in {
        "discarded": "'rolled_back', 'undone'",
        "pending": "'open'",
    }.items():
        status_sql = transactions_sql.CHANGE_STATUSES
        expected = (
            f"SELECT seq, status FROM ({status_sql}) WHERE status IN ({statuses})"
        )
        assert_rows(read(name).select("seq", "status"), messy.sql(expected))


@pytest.mark.parametrize(
    "job", [transfers.transfer_settlement_job, transfers.settle_across_ledgers]
)
def test_settlement_publishes_closing_balances_and_transfer_results(run, messy, job):
    read = run(job)
    settled = models.settle_transfers(
        messy, across_ledgers=job is transfers.settle_across_ledgers
    )
    assert_rows(read("accounts").select("acc_id", "balance"), settled.balances.items())
    accepted = [
        (r.seq, "Transfer successful") for r in settled.verdicts if r.status == "ok"
    ]
    assert_rows(read("accepted").select("seq", "message"), accepted)
    rejected = [(r.seq, r.status) for r in settled.verdicts if r.status != "ok"]
    assert_rows(read("refused").select("seq", "status"), rejected)
