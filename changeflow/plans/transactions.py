"""Jobs that process the transaction log of the employees table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from changeflow.functions.times import timestamp_literal
from changeflow.operators import transactions
from changeflow.operators.feeds import DELETE, archive_deleted
from changeflow.plans.changes import bonuses
from changeflow.sources.output import Output
from changeflow.sources.scratch import materialize
from changeflow.sources.tables import added_columns, scan_table

KEY = "emp_id"


def _read_txn_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_table(spark, input_dir, "txn_log")


def _read_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the employees snapshot, projected to the three columns used by the transaction log."""
    employees = scan_table(spark, input_dir, "employees")
    return employees.select("employee_id", "first_name", "salary").toDF(
        KEY, "emp_name", "salary"
    )


def transaction_replay_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table by replaying committed changes on top of its snapshot.

    Publishes `employees` (returned, with the `commit_seq` of each row's last write), `discarded`
    (changes rolled back fully or to a savepoint) and `pending` (changes in open transactions).
    Columns added to the schema keep their values until the row is deleted.
    """
    snapshot = _read_employees(spark, input_dir)
    status = col("status")
    changes = materialize(
        transactions.resolve_changes(
            _read_txn_log(spark, input_dir), ["op", *snapshot.columns]
        )
    )
    replayed = transactions.apply_committed(snapshot, changes, KEY)
    employees = scan_table(spark, input_dir, "employees")
    if added_cols := added_columns(employees, "employees"):
        deleted = changes.filter(isnotnull("commit_seq") & (col("op") == DELETE))
        added_values = employees.select(col("employee_id").alias(KEY), *added_cols)
        replayed = replayed.join(
            added_values.join(deleted[[KEY]].distinct(), KEY, "anti"), KEY, "left"
        )
    output = Output(spark, output_dir).publish(
        employees=replayed,
        discarded=changes.filter(
            status.isin(transactions.ROLLED_BACK, transactions.UNDONE)
        ),
        pending=changes.filter(status == transactions.OPEN),
    )
    return output.read("employees")


def transaction_audit_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an audit trail of committed changes with their before and after values.

    Publishes `audit` (returned), `bonuses` for inserted rows and `deleted_employees`. Rolled-back
    changes are excluded from all three.
    """
    snapshot = _read_employees(spark, input_dir)
    changes = transactions.resolve_changes(
        _read_txn_log(spark, input_dir), ["actor", "op", *snapshot.columns]
    )
    feed = materialize(transactions.committed_feed(snapshot, materialize(changes), KEY))
    value_cols = [
        col(f"{prefix}_row")[field].alias(f"{prefix}_{label}")
        for prefix in ("old", "new")
        for label, field in (("name", "emp_name"), ("salary", "salary"))
    ]
    key = coalesce("old_id", "new_id").alias(KEY)
    operation = col("op").alias("operation")
    output = Output(spark, output_dir).publish(
        audit=feed.select(
            "seq", "commit_seq", key, "actor", "ts", operation, *value_cols
        ),
        bonuses=bonuses(feed),
        deleted_employees=archive_deleted(feed, KEY, ["emp_name", "salary"]),
    )
    return output.read("audit")


def resolve_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each logged change as committed, rolled back, undone (savepoint rollback) or open."""
    changes = transactions.resolve_changes(_read_txn_log(spark, input_dir))
    return changes.select("seq", "session_id", "txn_no", "status", "commit_seq")


def transaction_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each transaction's size, timing and outcome to find long-running or open ones."""
    return transactions.summarize_transactions(
        transactions.resolve_changes(_read_txn_log(spark, input_dir))
    )


def snapshot_as_of(
    spark: SparkSession, input_dir: str, *, moment: str = "2025-03-22"
) -> DataFrame:
    """Return the table snapshot visible to a read-only transaction at `moment` (ISO 8601)."""
    return transactions.snapshot_as_of(
        _read_employees(spark, input_dir),
        _read_txn_log(spark, input_dir),
        KEY,
        timestamp_literal(moment),
    )


def read_only_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count and salary total visible to each read-only transaction."""
    totals = transactions.read_only_totals(
        _read_employees(spark, input_dir),
        _read_txn_log(spark, input_dir),
        KEY,
        "salary",
    )
    return totals.withColumnRenamed("total", "salary_total")


def lost_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find changes that overwrote concurrent writes committed while the change was pending."""
    return transactions.lost_updates(_read_txn_log(spark, input_dir), KEY)
