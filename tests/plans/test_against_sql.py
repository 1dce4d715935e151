"""Test jobs that can be expressed in SQL against their reference queries."""

import pytest

from changeflow.plans import (
    archive,
    archive_sql,
    books,
    books_sql,
    changes,
    changes_sql,
    operations,
    operations_sql,
    salaries,
    salaries_sql,
    school,
    school_sql,
    staff,
    staff_sql,
    streams,
    streams_sql,
    transactions,
    transactions_sql,
    transfers,
    transfers_sql,
)
from tests.support.datasets import assert_rows

EXPECTED = {
    changes.table_audit_job: changes_sql.DESCRIBED_NAME_AUDIT,
    changes.employee_change_job: changes_sql.EMPLOYEES_AFTER_ACCEPTED_CHANGES,
    changes.apply_changes: changes_sql.EMPLOYEES_AFTER_ALL_CHANGES,
    changes.sync_replica: changes_sql.EMPLOYEES_AFTER_ALL_CHANGES,
    changes.hire_bonuses: changes_sql.HIRE_BONUSES,
    changes.guard_changes: changes_sql.SALARY_CAP_RESULTS,
    changes.archive_deleted: changes_sql.DELETED_EMPLOYEES,
    changes.statement_row_counts: changes_sql.STATEMENT_ROW_COUNTS,
    changes.employee_history: changes_sql.EMPLOYEE_HISTORY,
    changes.employees_as_of: changes_sql.EMPLOYEES_AT_PAST_MOMENT,
    changes.column_change_audit: changes_sql.CHANGED_FIELDS,
    changes.replica_drift_check: changes_sql.REPLICA_DRIFT,
    changes.daily_payroll_by_department: changes_sql.DAILY_PAYROLL,
    operations.ddl_governance_job: operations_sql.SCHEMA_REQUEST_RESULTS,
    operations.access_audit_job: operations_sql.ACCESS_RECORDS,
    operations.conform_drop_log: operations_sql.CHECKED_DROPS,
    operations.session_durations: operations_sql.SESSIONS,
    operations.latest_open_sessions: operations_sql.LATEST_OPEN_SESSIONS,
    operations.peak_users_online: operations_sql.PEAK_USERS_ONLINE,
    operations.changes_by_session: operations_sql.CHANGES_BY_SESSION,
    operations.failed_login_bursts: operations_sql.FAILED_LOGIN_BURSTS,
    operations.live_objects: operations_sql.LIVE_OBJECTS,
    operations.daily_user_activity: operations_sql.DAILY_USER_ACTIVITY,
    operations.violations_by_user: operations_sql.VIOLATIONS_BY_USER,
    archive.archive_logs: archive_sql.FIRST_LOAD,
    archive.audit_archive_job: archive_sql.ARCHIVED_RECORDS,
    staff.hire_intake_job: staff_sql.HIRE_OUTCOMES,
    staff.numbered_insert_job: staff_sql.ASSIGNED_IDS,
    staff.append_rows: staff_sql.EMPLOYEES_WITH_HIRES,
    staff.add_column: staff_sql.EMPLOYEES_WITH_ADDED_COLUMN,
    staff.add_hire_day: staff_sql.EMPLOYEES_WITH_HIRE_DAY,
    staff.added_column_job: staff_sql.EDITED_EMPLOYEES_WITH_HIRE_DAY,
    staff.cluster_table: staff_sql.ALL_EMPLOYEES,
    staff.insert_missing_departments: staff_sql.BACKFILLED_DEPARTMENTS,
    staff.update_where: staff_sql.DEPARTMENT_UPDATE,
    staff.delete_where: staff_sql.EMPLOYEES_WITHIN_CAP,
    staff.enforce_stored_width: staff_sql.WIDTH_CHECK_RESULTS,
    staff.employee_by_id: staff_sql.SELECTED_EMPLOYEES,
    staff.join_departments: staff_sql.EMPLOYEES_WITH_DEPARTMENTS,
    staff.lookup_exact: staff_sql.LAST_NAME_LOOKUPS,
    staff.lookup_function: staff_sql.EMPLOYEE_LOOKUPS,
    salaries.salary_review_job: salaries_sql.REVIEWED_SALARIES,
    salaries.salary_review_effects: salaries_sql.REVIEW_EFFECTS,
    salaries.report_lines: salaries_sql.REPORT_LINES,
    salaries.threshold_raise: salaries_sql.THRESHOLD_RAISES,
    salaries.raise_from_threshold: salaries_sql.EMPLOYEES_AFTER_THRESHOLD_RAISE,
    salaries.tiered_raise: salaries_sql.TIERED_RAISES,
    salaries.department_bonus_and_raise: salaries_sql.DEPARTMENT_BONUSES_AND_RAISES,
    salaries.banded_raise: salaries_sql.BANDED_RAISES,
    salaries.commission_raise: salaries_sql.COMMISSION_RAISES,
    salaries.raise_cost_by_department: salaries_sql.RAISE_COSTS,
    school.split_view_insert: school_sql.TRAINERS_AND_SUBJECTS,
    school.find_by_name: school_sql.STUDENTS_BY_NAME,
    school.comparison_filters: school_sql.COMPARISON_MATCHES,
    school.logical_filters: school_sql.LOGICAL_MATCHES,
    school.courses_with_student: school_sql.COURSES_WITH_STUDENT,
    school.course_score_summary: school_sql.COURSE_SCORES,
    school.student_enrolments: school_sql.STUDENT_ENROLLMENTS,
    books.book_catalog_job: books_sql.EDITED_CATALOG,
    books.find_and_modify: books_sql.MODIFIED_BOOKS,
    books.count_books: books_sql.BOOK_COUNTS,
    books.average_publication_year: books_sql.AVERAGE_PUBLICATION_YEAR,
    books.genre_counts: books_sql.RANKED_GENRES,
    books.sort_by_year: books_sql.BOOKS_BY_YEAR,
    books.sort_by_year_and_title: books_sql.BOOKS_BY_YEAR_AND_TITLE,
    books.page_rows: books_sql.FIRST_TWO_PAGES,
    books.skip_rows: books_sql.ALL_BUT_FIRST_BOOKS,
    books.project_include: books_sql.TITLES_AND_AUTHORS,
    books.project_exclude: books_sql.BOOKS_WITHOUT_ISBN,
    books.regex_filters: books_sql.PATTERN_MATCHES,
    books.build_text_index: books_sql.TEXT_INDEX,
    books.text_search: books_sql.BOOKS_ABOUT_ROADS,
    books.index_and_search: books_sql.BOOKS_ABOUT_ROADS,
    books.text_search_many: books_sql.FIRST_BOOKS_PER_COURSE,
    transactions.transaction_replay_job: transactions_sql.COMMITTED_TABLE,
    transactions.resolve_transactions: transactions_sql.CHANGE_STATUSES,
    transactions.transaction_audit_job: transactions_sql.COMMITTED_AUDIT,
    transactions.transaction_summary: transactions_sql.TRANSACTION_SUMMARY,
    transactions.snapshot_as_of: transactions_sql.TABLE_AS_OF_TIMESTAMP,
    transactions.lost_updates: transactions_sql.LOST_UPDATES,
    transfers.post_transfers: transfers_sql.UNCHECKED_POSTINGS,
    transfers.scalar_function: transfers_sql.BALANCES_PLUS_TEN,
    streams.stream_audit: changes_sql.NAME_AUDIT,
    streams.stream_replica: changes_sql.EMPLOYEES_AFTER_ALL_CHANGES,
    streams.stream_guarded_changes: changes_sql.SALARY_CAP_RESULTS,
    streams.stream_policy_alerts: streams_sql.POLICY_ALERTS,
    streams.stream_schema_audit: streams_sql.SCHEMA_AUDIT,
    streams.stream_failed_login_counts: streams_sql.HOURLY_FAILED_LOGINS,
    streams.stream_sessions: streams_sql.CLOSED_ON_TIME_SESSIONS,
    streams.stream_committed_changes: streams_sql.COMMITTED_CHANGES,
}

SLICED_PLANS = [
    changes.employee_history,
    changes.replica_drift_check,
    operations.session_durations,
    operations.peak_users_online,
    operations.changes_by_session,
    transactions.resolve_transactions,
    transactions.lost_updates,
]


@pytest.mark.parametrize("plan", EXPECTED)
def test_result_matches_reference_sql(spark, dataset, plan):
    assert_rows(plan(spark, dataset.path), dataset.sql(EXPECTED[plan]))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("plan", SLICED_PLANS)
def test_slicing_hot_keys_preserves_results(spark, messy, plan):
    assert_rows(plan(spark, messy.path), messy.sql(EXPECTED[plan]))


def test_every_reference_query_returns_rows_on_messy_dataset(messy):
    assert [
        plan.__name__ for plan, sql in EXPECTED.items() if not messy.sql(sql).num_rows
    ] == []
