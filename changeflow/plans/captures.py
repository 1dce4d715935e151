"""Snapshot-based change data capture (CDC) for the employees table.

Each run appends one capture to the output's `employee_changes` and records it in `captures`. The
output can be used as the input of any batch or streaming job that reads the change feed.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    current_user,
    isnotnull,
    isnull,
    lit,
)

from changeflow.functions.times import timestamp_literal
from changeflow.operators import feeds, replicas
from changeflow.operators.digests import row_hash
from changeflow.plans import policy
from changeflow.plans.changes import KEY, name_audit, next_backup
from changeflow.sources.output import Output, Release
from changeflow.sources.schemas import add_missing_fields
from changeflow.sources.tables import scan_table

FEED = "employee_changes"


def compare_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    later_dir: str,
    user: str | None = None,
    time: str | None = None,
    first_seq: int = 1,
    audit: bool = False,
) -> DataFrame:
    """Diff `employees` against the snapshot in `later_dir` and append to the output's change feed.

    Changes are attributed to `user` at `time`. Sequence numbers continue from the end of the feed,
    or start at `first_seq` if that is higher. With `audit`, the changes are also validated against
    the salary cap, and `quarantine`, `audit` and `backup` are updated.
    """
    before, after = (
        scan_table(spark, path, "employees") for path in (input_dir, later_dir)
    )
    job = capture_and_audit if audit else capture
    return job(before, after, output_dir, user, time, first_seq)


def capture(
    before: DataFrame,
    after: DataFrame,
    output_dir: str | None = None,
    user: str | None = None,
    time: str | None = None,
    first_seq: int = 1,
) -> DataFrame:
    """Append the changes between two snapshots to the output's change feed.

    `user` and `time` default to the current user and time. Reruns are idempotent. Returns the key,
    the operation, and the old and new last name, salary and department for each change.
    """
    with Output(before.sparkSession, output_dir).release() as release:
        changes, _ = _append_capture(release, before, after, user, time, first_seq)
    value_cols = _old_and_new_columns("last_name", "salary", "department_id")
    return changes.select(_changed_key(), "op", *value_cols)


def capture_and_audit(
    before: DataFrame,
    after: DataFrame,
    output_dir: str | None = None,
    user: str | None = None,
    time: str | None = None,
    first_seq: int = 1,
) -> DataFrame:
    """Like `capture`, but also enforce the salary cap and update the audit trail and backup.

    Rejected changes go to `quarantine` and accepted changes to `audit`; `backup` is `before` with
    the accepted changes applied. Returns each change with its validation result and backup salary.
    """
    with Output(before.sparkSession, output_dir).release() as release:
        changes, is_new = _append_capture(release, before, after, user, time, first_seq)
        validated = feeds.validate_changes(
            changes, policy.salary_over_cap(), scope="row"
        )
        if is_new or "backup" not in release.previous:
            accepted = validated.filter(isnull("error_code"))
            release.append(
                "quarantine", validated.filter(isnotnull("error_code")), widen=True
            )
            release.append("audit", name_audit(accepted))
            release.replace(
                "backup",
                next_backup(add_missing_fields(before, after.schema), accepted),
            )
    backup = release.read("backup").select(KEY, col("salary").alias("backup_salary"))
    detail_cols = (
        "seq",
        "stmt_id",
        "ts",
        "actor",
        "op",
        *_old_and_new_columns("salary"),
        "error_code",
    )
    return validated.select(_changed_key(), *detail_cols).join(backup, KEY, "left")


def _append_capture(
    release: Release,
    before: DataFrame,
    after: DataFrame,
    user: str | None,
    time: str | None,
    first_seq: int,
) -> tuple[DataFrame, bool]:
    """Append a capture unless it is a duplicate; return its feed rows and whether they are new."""
    output, capture_no = release.previous, 1
    if FEED in output:
        last_capture_no, last_seq = (
            output.read("captures").agg(F.max("capture_no"), F.max("last_seq")).first()
        )
        capture_no = last_capture_no + 1
        first_seq = max(first_seq, last_seq + 1)
    actor = current_user() if user is None else lit(user)
    ts = timestamp_literal(
        time or output.spark.sql("SELECT string(localtimestamp())").first()[0]
    )
    changes = replicas.capture_changes(before, after, KEY, actor, ts, first_seq)

    payload_schema = changes.select("old_id", "new_id", "old_row", "new_row").schema
    metrics = count("*").alias("rows"), bit_xor(row_hash(payload_schema)).alias(
        "digest"
    )
    observation = Observation()
    release.append(FEED, changes.observe(observation, *metrics), widen=True)
    # Blocks until the write completes, and raises if it failed.
    appended = release.added(FEED)

    entry = output.spark.range(1, numPartitions=1).select(
        lit(capture_no).alias("capture_no"),
        actor.alias("actor"),
        ts.alias("ts"),
        lit(first_seq).cast("bigint").alias("first_seq"),
        lit(first_seq + observation.get["rows"] - 1).cast("bigint").alias("last_seq"),
        lit(observation.get["digest"]).cast("bigint").alias("digest"),
    )
    if FEED in output and (
        seq_range := _find_duplicate_capture(entry, output.read("captures")).first()
    ):
        release.cancel()
        return output.read(FEED).filter(col("seq").between(*seq_range)), False
    release.accumulate("captures", entry)
    return appended, True


def _find_duplicate_capture(entry: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the sequence range of any existing capture that `entry` duplicates.

    A duplicate has the same digest, and either has the same timestamp or is the latest capture and
    non-empty. Identical changes can legitimately recur, but only after others have reverted them.
    """
    is_latest = (captures["capture_no"] == entry["capture_no"] - 1) & entry[
        "digest"
    ].isNotNull()
    digest_matches = captures["digest"].eqNullSafe(entry["digest"])
    duplicates = captures.join(
        entry, digest_matches & ((captures["ts"] == entry["ts"]) | is_latest), "semi"
    )
    return duplicates.select("first_seq", "last_seq")


def _changed_key() -> Column:
    return coalesce("old_id", "new_id").alias(KEY)


def _old_and_new_columns(*fields: str) -> list[Column]:
    prefixes = "old", "new"
    return [
        col(f"{prefix}_row")[name].alias(f"{prefix}_{name}")
        for name in fields
        for prefix in prefixes
    ]
