"""Streaming jobs.

Each job processes all available data in its log and returns the resulting table. When rerun with
the same output, it resumes and reads only new files. With a trigger interval in `every`, such as
"1 minute", it polls the log until stopped. The log may be the output of an upstream job. Results
are independent of arrival order, batch sizes and restarts. With `by_date`, audit tables are
partitioned by `audit_date`.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from changeflow.functions.predicates import equals, all_not_null
from changeflow.functions.strict_json import try_cast_variant, member
from changeflow.functions.times import seconds_between
from changeflow.operators.oplog import is_schema_request
from changeflow.operators.refusals import any_violation, first_violation
from changeflow.operators.replicas import image_fields
from changeflow.plans import changes, policy
from changeflow.plans.archive import DAY, with_audit_date
from changeflow.plans.books import INDEXED_FIELDS
from changeflow.plans.operations import GOVERNANCE_TABLES, GOVERNANCE_TIMES
from changeflow.sources.documents import extract_document_id, with_parsed_json
from changeflow.sources.output import Output, Release
from changeflow.sources.tables import scan_table
from changeflow.streaming import (
    appends,
    guard,
    reordering,
    replica,
    sessions,
    settlement,
    text_index,
)
from changeflow.streaming.changelog import get_current_rows
from changeflow.streaming.runner import BatchStep, stream_log

SESSION_LATENESS_SECONDS = 3_600


def _build_audit_step(
    tables: Mapping[str, Callable[[DataFrame], DataFrame]],
    time_cols: Mapping[str, str],
    by_date: bool,
) -> BatchStep:
    def build_dated_transform(name: str) -> Callable[[DataFrame], DataFrame]:
        return lambda log: with_audit_date(tables[name](log), time_cols[name])

    partitioned_tables = {
        name: build_dated_transform(name)
        for name in tables
        if by_date and name in time_cols
    }
    return partial(
        appends.append_new_rows, tables={**tables, **partitioned_tables}, day=DAY
    )


def _seed_backup(output: Output, input_dir: str) -> None:
    employees, feed = changes.read_snapshot_and_feed(output.spark, input_dir)
    replica.seed_replica(output, employees, changes.KEY, image_fields(feed).names)


def stream_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    by_date: bool = False,
    backup: bool = False,
) -> DataFrame:
    """Stream the change feed into the `audit`, `bonuses` and `deleted_employees` tables.

    With `backup`, each batch is also merged into the `stream_replica` table in the same release.
    """
    output = Output(spark, output_dir)
    audit_step = _build_audit_step(changes.AUDIT_TABLES, changes.AUDIT_TIMES, by_date)
    if backup:
        _seed_backup(output, input_dir)

    def process_batch(batch: DataFrame, release: Release) -> None:
        audit_step(batch, release)
        if "backup" in output:
            replica.merge_changes(batch, release, changes.KEY)

    stream_log(input_dir, "employee_changes", process_batch, output, every)
    return output.read("audit")


def stream_replica(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Sync the employees `backup` table with the change feed, handling late and duplicate rows."""
    output = Output(spark, output_dir)
    _seed_backup(output, input_dir)
    process_batch = partial(replica.merge_changes, key=changes.KEY)
    stream_log(input_dir, "employee_changes", process_batch, output, every)
    return replica.read_replica(output, changes.KEY)


def stream_guarded_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Enforce the salary cap on the change feed, retracting statements invalidated by late rows."""
    output = Output(spark, output_dir)
    process_batch = partial(guard.guard_statements, violation=policy.salary_over_cap())
    stream_log(input_dir, "employee_changes", process_batch, output, every)
    return changes.verdicts(
        get_current_rows(output.read("checked_changes").drop("old_row", "new_row"))
    )


def _build_policy_alerts(log: DataFrame) -> DataFrame:
    rules = policy.operations_violations()
    alert = first_violation(rules, "name")
    code = first_violation(rules, "code")
    violations = log.filter(any_violation(rules))
    return violations.select(
        "seq", "ts", "actor", alert.alias("alert"), code.alias("code")
    )


def stream_policy_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Emit `alerts` for out-of-hours ALTERs, DROPs of the protected table and failed logins."""
    output = Output(spark, output_dir)
    process_batch = partial(
        appends.append_new_rows, tables={"alerts": lambda alerts: alerts}
    )
    stream_log(
        input_dir, "ops_log", process_batch, output, every, prepare=_build_policy_alerts
    )
    return output.read("alerts")


def _filter_schema_requests(log: DataFrame) -> DataFrame:
    return log.filter(is_schema_request())


def stream_schema_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Incrementally update the `ddl_governance_job` log tables and return `schema_audit`."""
    output = Output(spark, output_dir)
    process_batch = _build_audit_step(GOVERNANCE_TABLES, GOVERNANCE_TIMES, by_date)
    stream_log(
        input_dir,
        "ops_log",
        process_batch,
        output,
        every,
        prepare=_filter_schema_requests,
    )
    return output.read("schema_audit")


def _filter_failed_logins(log: DataFrame) -> DataFrame:
    return log.filter(policy.failed_login().condition).select("seq", "ts", "actor")


def stream_failed_login_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain `hourly_counts` of failed logins per user by event time, including late rows."""
    output = Output(spark, output_dir)
    stream_log(
        input_dir,
        "ops_log",
        appends.count_by_hour,
        output,
        every,
        prepare=_filter_failed_logins,
    )
    return output.read("hourly_counts").drop("slot")


def stream_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Emit `sessions` as they close. Events received over an hour late go to `late_events`."""
    output = Output(spark, output_dir)
    is_late = seconds_between(col("ts"), col("received_at")) > SESSION_LATENESS_SECONDS
    process_batch = partial(sessions.close_sessions, is_late=is_late)
    stream_log(
        input_dir,
        "ops_log",
        process_batch,
        output,
        every,
        prepare=sessions.logons_and_logoffs,
    )
    return sessions.read_sessions(output)


def stream_committed_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Stream committed DML from the transaction log into the `committed_changes` feed."""
    output = Output(spark, output_dir)
    stream_log(input_dir, "txn_log", reordering.commit_changes, output, every)
    columns = ["seq", "session_id", "commit_seq", "op", "emp_id", "salary"]
    return get_current_rows(output.read("committed_changes"), columns)


def stream_transfer_settlement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Settle a stream of transfer requests, keeping `verdicts` and `balances` consistent."""
    output = Output(spark, output_dir)
    settlement.seed_balances(output, scan_table(spark, input_dir, "accounts"))
    stream_log(input_dir, "transfers", settlement.settle_transfers, output, every)
    return get_current_rows(output.read("verdicts"), ["seq", "ledger_id", "status"])


def _parse_book_inserts(log: DataFrame) -> DataFrame:
    """Parse book inserts that have a valid id. Non-string titles and authors become null."""
    document = col("document")
    text_cols = [
        try_cast_variant(member(document, name), StringType()).alias(name)
        for name in INDEXED_FIELDS
    ]
    parsed = with_parsed_json(
        log.filter(equals("collection_name", "books")), name="document"
    )
    return parsed.select(
        "seq", extract_document_id(document).alias("_id"), *text_cols
    ).filter(all_not_null("_id"))


def stream_text_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Add incoming books to the inverted index (`postings`) and return book counts per term."""
    output = Output(spark, output_dir)
    text_index.seed_index(output, scan_table(spark, input_dir, "books"), INDEXED_FIELDS)
    process_batch = partial(text_index.index_arrivals, fields=INDEXED_FIELDS)
    stream_log(
        input_dir,
        "doc_inserts",
        process_batch,
        output,
        every,
        prepare=_parse_book_inserts,
    )
    return text_index.read_term_counts(output).withColumnRenamed(
        "documents", "book_count"
    )
