"""Test that Spark generates the intended physical plans for each job."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from changeflow.plans import (
    books,
    changes,
    operations,
    salaries,
    school,
    staff,
    transactions,
    transfers,
)
from changeflow.sources import scratch


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, messy, configure, monkeypatch):
    """Capture the physical plans of a job's writes and result, with auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    write_plans, original_write = [], DataFrame.write

    def capture_write_plan(df):
        write_plans.append(physical_plan(df))
        return original_write.fget(df)

    def collect_plans(job) -> str:
        result_plan = physical_plan(job(spark, messy.path))
        return "\n".join([*write_plans, result_plan])

    monkeypatch.setattr(DataFrame, "write", property(capture_write_plan))
    return collect_plans


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (salaries.salary_review_job, 0),
        (staff.update_where, 0),
        (school.comparison_filters, 0),
        (books.text_search, 0),
        (books.skip_rows, 0),
        (operations.ddl_governance_job, 1),
        (operations.session_durations, 1),
        (operations.changes_by_session, 1),
        (changes.employee_history, 1),
        (transactions.resolve_transactions, 1),
        (transactions.transaction_summary, 1),
        (transfers.screen_transfers, 1),
    ],
)
def test_number_of_shuffles(plans_of, job, shuffles):
    assert len(re.findall(r"\bExchange ", plans_of(job))) == shuffles


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (changes.hire_bonuses, "EqualTo(op,Insert)", "first_name"),
        (operations.approx_daily_users, "EqualTo(event,LOGON)", "obj_name"),
        (school.logical_filters, "GreaterThanOrEqual(scores.math,80)", "name"),
        (books.index_and_search, "In(_id, ", "isbn"),
        (operations.access_audit_job, "EqualTo(event,STARTUP)", "obj_name"),
        (salaries.report_lines, "In(department_id, [50,90])", "email"),
    ],
)
def test_predicate_pushdown_and_column_pruning(plans_of, job, pushed, unread):
    plans = plans_of(job)
    assert any(pushed in filters for filters in re.findall(r"PushedFilters: .*", plans))
    assert all(
        f"{unread}:" not in schema for schema in re.findall(r"ReadSchema: .*", plans)
    )


@pytest.mark.parametrize(
    "job",
    [
        staff.lookup_function,
        staff.numbered_insert_job,
        school.student_records_job,
        books.text_search_many,
        operations.failed_login_bursts,
        operations.unusual_access_scores,
        transactions.read_only_totals,
        transactions.lost_updates,
    ],
)
def test_no_nested_loop_joins_or_python_udfs(plans_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plans_of(job)
    )


def test_doc_inserts_table_is_scanned_twice(plans_of):
    assert plans_of(school.insert_documents).count("/doc_inserts.parquet]") == 2


@pytest.mark.parametrize(
    ("job", "columns"),
    [(operations.access_audit_job, []), (changes.employee_change_job, [["stmt_id"]])],
)
def test_log_is_not_materialized_to_scratch(spark, messy, job, columns):
    with patch.object(scratch, "_write", wraps=scratch._write) as mock_write:
        job(spark, messy.path)
    assert [call.args[0].columns for call in mock_write.call_args_list] == columns


def test_document_body_is_not_a_shuffle_key(plans_of):
    assert not re.search(
        r"hashpartitioning\([^)]*body", plans_of(school.insert_documents)
    )


def test_postings_are_shuffled_once_and_without_sampling(plans_of):
    assert re.findall(r"Exchange (\w+)\(term", plans_of(books.build_text_index)) == [
        "hashpartitioning"
    ]
