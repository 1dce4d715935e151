"""Audit, validation and replication jobs for the employees change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import LongType

from changeflow.functions.numbers import round_to_type
from changeflow.functions.predicates import holds
from changeflow.functions.times import audit_text, timestamp_literal
from changeflow.operators import feeds, lineage, replicas
from changeflow.operators.documents import group_count
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.plans import policy
from changeflow.plans.archive import write_audits
from changeflow.sources.output import Output
from changeflow.sources.schemas import mark_run_metadata, add_missing_fields
from changeflow.sources.tables import scan_table

KEY = "employee_id"


def name_audit(feed: DataFrame) -> DataFrame:
    """Build the audit trail of employee last names."""
    return feeds.audit_trail(feed, name="last_name")


def bonuses(feed: DataFrame) -> DataFrame:
    """Compute each inserted employee's bonus as a fraction of salary, rounded to an integer."""
    bonus = round_to_type(col("new_row.salary") * policy.HIRE_BONUS_RATE, LongType())
    return feeds.derive_on_insert(
        feed, employee_id=col("new_id"), bonus=bonus, bonus_date=col("ts")
    )


def deleted_employees(feed: DataFrame) -> DataFrame:
    """Return an archive record for each deleted employee."""
    return feeds.archive_deleted(
        feed, KEY, ["first_name", "last_name", "salary", "job_id"]
    )


# For each audit table: the row-level transformation of the feed, and the timestamp column.
AUDIT_TABLES = {
    "audit": name_audit,
    "bonuses": bonuses,
    "deleted_employees": deleted_employees,
}
AUDIT_TIMES = {
    "audit": "entry_date",
    "bonuses": "bonus_date",
    "deleted_employees": "deleted_on",
}


def next_backup(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the employees snapshot with all changes applied."""
    return replicas.sync_replica(employees, feed, KEY).drop("last_seq")


def verdicts(validated: DataFrame) -> DataFrame:
    """Return each change's validation result, with `offends` and `rejected` flags."""
    is_violation = holds(col("offends"))
    is_rejected = isnotnull("error_code")
    flags = is_violation.alias("offends"), is_rejected.alias("rejected")
    return validated.select("seq", "stmt_id", "op", *flags, "error_code", "message")


def _read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_table(spark, input_dir, "employee_changes")


def read_snapshot_and_feed(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the employees snapshot and change feed, adding any feed-only columns to the snapshot."""
    feed = _read_feed(spark, input_dir)
    return (
        add_missing_fields(
            scan_table(spark, input_dir, "employees"), replicas.image_fields(feed)
        ),
        feed,
    )


def table_audit_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    by_date: bool = False
) -> DataFrame:
    """Audit every change to the employees table and update its backup.

    Publishes `audit` (who changed which name and when, with a message), `backup` (the table with
    all changes applied) and `statement_totals` (rows affected per statement). Returns `audit`,
    which is partitioned by `audit_date` if `by_date` is set.
    """
    employees, feed = read_snapshot_and_feed(spark, input_dir)
    audit = name_audit(feed).withColumn("entry_text", audit_text(col("entry_date")))
    with Output(spark, output_dir).release() as release:
        write_audits(
            release, AUDIT_TIMES if by_date else {}, audit=feeds.describe_changes(audit)
        )
        release.replace("backup", next_backup(employees, feed))
        release.replace("statement_totals", feeds.statement_row_counts(feed))
    return release.read("audit")


def employee_change_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply statements that pass the salary cap check, and quarantine all rows of those that fail.

    Publishes the updated `employees` (with the `last_seq` that wrote each row), `bonuses` for
    accepted inserts, `deleted_employees` and `quarantine`. Returns `employees`.
    """
    employees, feed = read_snapshot_and_feed(spark, input_dir)
    accepted, rejected = feeds.split_valid_changes(feed, policy.salary_over_cap())
    output = Output(spark, output_dir).publish(
        employees=mark_run_metadata(
            replicas.sync_replica(employees, accepted, KEY), "last_seq"
        ),
        bonuses=bonuses(accepted),
        deleted_employees=deleted_employees(accepted),
        quarantine=deduplicate_log(rejected),
    )
    return output.read("employees")


def apply_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the entire feed without validation and publish the updated `employees`.

    Columns missing from the feed keep their values, even when a row's key changes.
    """
    employees = next_backup(*read_snapshot_and_feed(spark, input_dir))
    return Output(spark, output_dir).publish(employees=employees).read("employees")


def sync_replica(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the entire feed into `backup` by key, including updates that change the key."""
    backup = next_backup(*read_snapshot_and_feed(spark, input_dir))
    return Output(spark, output_dir).publish(backup=backup).read("backup")


def sync_backup_by_name(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync a `backup` of `email` values that has no primary key by matching on value.

    Returns each distinct `email` in the backup with its row count as `copies`.
    """
    backup = lineage.sync_by_value(*read_snapshot_and_feed(spark, input_dir), "email")
    output = Output(spark, output_dir).publish(backup=backup)
    return group_count(output.read("backup"), "email", "copies")


def hire_bonuses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `bonuses` of 10% of salary for all inserted employees."""
    output = Output(spark, output_dir).publish(
        bonuses=bonuses(_read_feed(spark, input_dir))
    )
    return output.read("bonuses")


def guard_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed against the salary cap and publish it as `accepted` and `rejected`.

    Returns each change with the flags `offends` (the change itself violates the cap) and
    `rejected` (its statement was rejected).
    """
    feed = _read_feed(spark, input_dir)
    is_rejected = isnotnull("error_code")
    validated = feeds.validate_changes(feed, policy.salary_over_cap())
    accepted = validated.filter(~is_rejected)[feed.columns]
    rejected = validated.filter(is_rejected)
    output = Output(spark, output_dir).publish(
        accepted=deduplicate_log(accepted), rejected=deduplicate_log(rejected)
    )
    return verdicts(union_by_name([output.read("accepted"), output.read("rejected")]))


def archive_deleted(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `deleted_employees`: their last values, with who deleted them and when."""
    archive = deleted_employees(_read_feed(spark, input_dir))
    return (
        Output(spark, output_dir)
        .publish(deleted_employees=archive)
        .read("deleted_employees")
    )


def statement_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows affected by each statement, including statements that affected none."""
    return feeds.statement_row_counts(_read_feed(spark, input_dir))


def employee_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 `history` of each employee's job, salary and department."""
    employees, feed = read_snapshot_and_feed(spark, input_dir)
    history = replicas.row_history(
        employees.select(KEY, "job_id", "salary", "department_id"), feed, KEY
    )
    return Output(spark, output_dir).publish(history=history).read("history")


def employees_as_of(
    spark: SparkSession, input_dir: str, *, moment: str = "2025-03-22"
) -> DataFrame:
    """Rebuild the employees table as of `moment` (ISO 8601) for point-in-time recovery."""
    employees, feed = read_snapshot_and_feed(spark, input_dir)
    return replicas.sync_replica(
        employees, feed.filter(col("ts") < timestamp_literal(moment)), KEY
    )


def column_change_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a column-level audit of updates, with old and new values, user and timestamp."""
    return feeds.changed_fields(_read_feed(spark, input_dir), KEY)


def replica_drift_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find changes that conflict with the replica's state, a sign that the feed is missing rows."""
    return replicas.find_drift(*read_snapshot_and_feed(spark, input_dir), KEY)


def employee_id_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each employee through any number of key changes to the final ID or deletion."""
    return lineage.key_lineage(*read_snapshot_and_feed(spark, input_dir), KEY)


def daily_payroll_by_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each department's end-of-day headcount and payroll for every day it had changes."""
    totals = feeds.daily_group_totals(
        *read_snapshot_and_feed(spark, input_dir), "department_id", "salary"
    )
    return totals.withColumnsRenamed({"row_count": "headcount", "total": "payroll"})
