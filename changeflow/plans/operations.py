"""Jobs on the operations log: schema governance, access auditing and user activity."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
    when,
)

from changeflow.functions.predicates import is_false_or_null, holds, all_not_null
from changeflow.operators import estimates, oplog, sessions
from changeflow.operators.anomalies import score_user_days
from changeflow.operators.conformance import ConformanceResult, check_rows, conform_rows
from changeflow.operators.feeds import affects_row
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.refusals import any_violation, first_violation
from changeflow.operators.rules import first_case
from changeflow.operators.transactions import is_kind
from changeflow.plans import policy
from changeflow.plans.archive import write_audits
from changeflow.sources.output import Output
from changeflow.sources.tables import scan_table

# Minimum number of failed logins in a burst, and maximum gap between consecutive attempts.
BURST_MIN_ATTEMPTS = 5
BURST_GAP_SECONDS = 600
# Slightly below 0.5%, so estimation error cannot exclude an object with a 0.5% share.
BUSY_OBJECT_SHARE = 0.0045
# In standard deviations above the user's baseline.
ANOMALY_SCORE_THRESHOLD = 4.0


def _read_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_table(spark, input_dir, "ops_log")


def _exclude_rejected(log: DataFrame) -> DataFrame:
    """Filter out DDL requests that violate the schema policy."""
    return log.filter(is_false_or_null(any_violation(policy.schema_violations())))


def _rejected_requests(log: DataFrame) -> DataFrame:
    return oplog.validate_schema_requests(log, policy.schema_violations()).filter(
        all_not_null("refusal_code")
    )


def _conform_drop_log(log: DataFrame) -> ConformanceResult:
    return conform_rows(oplog.drop_log(_exclude_rejected(log)), policy.DROP_LOG_COLUMNS)


# Row-level transformations that derive each schema governance table from the operations log.
GOVERNANCE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "schema_audit": lambda log: oplog.ddl_audit(
        _exclude_rejected(log), policy.AUDITED_USER
    ),
    "audit_log": lambda log: oplog.table_creations(_exclude_rejected(log)),
    "drop_log": lambda log: _conform_drop_log(log).fitting,
    "quarantine": lambda log: _conform_drop_log(log).unfit,
    "refused": _rejected_requests,
}

# The timestamp column of each audit table.
GOVERNANCE_TIMES = {
    "schema_audit": "ddl_date",
    "audit_log": "creation_time",
    "drop_log": "dropped_on",
    "refused": "ts",
}
ACCESS_TIMES = {
    "startup_audit": "event_date",
    "logon_audit": "event_date",
    "failed_logins": "attempt_time",
    "user_activity_log": "logon_time",
}


def ddl_governance_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    by_date: bool = False
) -> DataFrame:
    """Validate DDL requests against business hours and drop protection, and log accepted ones.

    Publishes `requests` (each request's validation result and which logs contain it), `refused`,
    `schema_audit` (the audited user's requests), `audit_log` (table creations), `drop_log` and
    `quarantine` (drops whose names are too long for the drop log). With `by_date`, the logs and
    `refused` are partitioned by `audit_date`. Returns `requests`.
    """
    validated = deduplicate_log(
        oplog.validate_schema_requests(
            _read_log(spark, input_dir), policy.schema_violations()
        )
    )
    schema_checked = check_rows(
        validated.withColumns(oplog.drop_log_columns()), policy.DROP_LOG_COLUMNS
    )
    log_conditions = {
        "in_schema_audit": col("actor") == policy.AUDITED_USER,
        "in_audit_log": oplog.is_table_creation(),
        "in_drop_log": oplog.is_event("DROP") & col("accepted"),
    }
    flags = [
        holds(isnull("refusal_code") & condition).alias(name)
        for name, condition in log_conditions.items()
    ]

    with Output(spark, output_dir).release() as release:
        release.replace("requests", schema_checked.select(*validated.columns, *flags))
        requests = release.read("requests")
        for name, transform in GOVERNANCE_TABLES.items():
            write_audits(
                release,
                GOVERNANCE_TIMES if by_date else {},
                **{name: transform(requests)}
            )
    return requests.drop("obj_owner", "message")


def access_audit_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    by_date: bool = False
) -> DataFrame:
    """Build the four access audit tables from server events.

    Publishes `startup_audit`, `logon_audit` (the audited user's logons), `failed_logins`,
    `user_activity_log` (session durations) and `quarantine` (records of the last two whose username
    is too long). Returns the union of these tables, with each record's source in `log_name`. With
    `by_date`, the four audit tables are partitioned by `audit_date`.
    """
    log = _read_log(spark, input_dir)
    username_schema = policy.USERNAME_COLUMN
    attempts = log.filter(oplog.is_event("LOGON") | policy.failed_login().condition)
    attempts = attempts.select("seq", col("actor").alias("username"), "event", "ts")
    failures = oplog.failed_logins(log, policy.WRONG_PASSWORD_CODE)
    output = Output(spark, output_dir)
    with output.release() as release:
        write = partial(write_audits, release, ACCESS_TIMES if by_date else {})
        write(
            user_activity_log=conform_rows(
                sessions.session_durations(log), username_schema
            ).fitting
        )
        write(startup_audit=deduplicate_log(oplog.startup_audit(log)))
        write(logon_audit=deduplicate_log(oplog.logon_audit(log, policy.AUDITED_USER)))
        write(
            failed_logins=deduplicate_log(
                conform_rows(failures, username_schema).fitting
            )
        )
        write(quarantine=deduplicate_log(conform_rows(attempts, username_schema).unfit))

    def read_records(table_name: str, time_col: str, *detail_cols: str) -> DataFrame:
        id_cols = lit(table_name).alias("log_name"), "seq", "username"
        return output.read(table_name).select(
            *id_cols, col(time_col).alias("event_time"), *detail_cols
        )

    return union_by_name(
        [
            read_records("startup_audit", "event_date", "time_text"),
            read_records("logon_audit", "event_date", "time_text"),
            read_records("failed_logins", "attempt_time"),
            read_records(
                "user_activity_log", "logon_time", "logoff_time", "duration_minutes"
            ),
            read_records("quarantine", "ts"),
        ]
    )


def conform_drop_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate accepted drops against the drop log's column length limits.

    Publishes `drop_log` and `quarantine`, and returns their union with any columns that exceed
    their limit listed in `too_long`.
    """
    valid, invalid = _conform_drop_log(_read_log(spark, input_dir))
    output = Output(spark, output_dir).publish(
        drop_log=deduplicate_log(valid), quarantine=deduplicate_log(invalid)
    )
    all_drops = union_by_name([output.read("drop_log"), output.read("quarantine")])
    return all_drops.drop("wrong_type").withColumn("accepted", isnull("too_long"))


def session_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each user's logons with logoffs and compute session durations in minutes."""
    return sessions.session_durations(_read_log(spark, input_dir))


def latest_open_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the users still logged on, with their latest logon and number of open sessions."""
    return sessions.latest_open(_read_log(spark, input_dir))


def peak_users_online(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent users, and when it was reached."""
    return sessions.peak_users_online(_read_log(spark, input_dir))


def changes_by_session(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each row change to its user session, keeping changes with no matching session."""
    changes = scan_table(spark, input_dir, "employee_changes").filter(affects_row())
    return sessions.match_actions_to_sessions(changes, _read_log(spark, input_dir))


def failed_login_bursts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find bursts of failed logins per user, and flag those that ended in a successful logon."""
    is_failure = policy.failed_login().condition
    return sessions.failure_bursts(
        _read_log(spark, input_dir), is_failure, BURST_GAP_SECONDS, BURST_MIN_ATTEMPTS
    )


def live_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild the list of existing schema objects from CREATE and accepted DROP events."""
    log = _read_log(spark, input_dir)
    return oplog.live_objects(
        log.filter(is_false_or_null(policy.protected_drop().condition))
    )


def daily_user_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each user's daily activity across the operations, change and transaction logs."""
    conditions_by_log = {
        "ops_log": {
            "logons": oplog.is_event("LOGON"),
            "failed_logins": policy.failed_login().condition,
            "ddl_requests": oplog.is_schema_request(),
        },
        "employee_changes": {"rows_changed": affects_row()},
        "txn_log": {"commits": is_kind("COMMIT"), "rollbacks": is_kind("ROLLBACK")},
    }

    def classify_events(log: str) -> DataFrame:
        activity = first_case(
            ((condition, name) for name, condition in conditions_by_log[log].items()),
            None,
        )
        # Unclassified rows only show that the user was active that day, so they need no `seq`.
        return (
            scan_table(spark, input_dir, log)
            .filter(all_not_null("actor"))
            .select(
                col("actor").alias("username"),
                to_date("ts").alias("activity_date"),
                activity.alias("activity"),
                when(activity.isNotNull(), col("seq")).alias("seq"),
            )
        )

    activity_names = [
        name for conditions in conditions_by_log.values() for name in conditions
    ]
    return (
        deduplicate_log(union_by_name(map(classify_events, conditions_by_log)))
        .groupBy("username", "activity_date")
        .agg(
            *(count_if(col("activity") == name).alias(name) for name in activity_names)
        )
    )


def violations_by_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count violations per user and rule, with the first and last timestamps.

    Salary cap violations count once per statement, and all others once per event.
    """
    cap_rule = policy.salary_over_cap()
    rules = policy.operations_violations()
    statements = scan_table(spark, input_dir, "employee_changes").filter(
        cap_rule.condition
    )
    events = _read_log(spark, input_dir).filter(any_violation(rules))
    violations = union_by_name(
        [
            statements.withColumns(
                {"code": lit(cap_rule.code), "breach": col("stmt_id")}
            ),
            events.withColumns(
                {"code": first_violation(rules, "code"), "breach": col("seq")}
            ),
        ]
    )
    return violations.groupBy(col("actor").alias("username"), "code").agg(
        count_distinct("breach").alias("violations"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def approx_daily_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct users who logged on, per day and over the trailing seven days."""
    logons = _read_log(spark, input_dir).filter(oplog.is_event("LOGON"))
    logons = logons.withColumn("activity_date", to_date("ts"))
    user_counts = estimates.rolling_distinct_counts(
        logons, "activity_date", "actor", days=7
    )
    return user_counts.withColumnsRenamed(
        {"on_day": "day_users", "in_period": "week_users"}
    )


def approx_session_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of the sessions closed each day."""
    closed = session_durations(spark, input_dir).filter(all_not_null("logoff_time"))
    closed = closed.withColumn("logoff_date", to_date("logoff_time"))
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    summary = estimates.group_quantiles(
        closed, "logoff_date", "duration_minutes", quantiles
    )
    return summary.withColumnRenamed("count", "sessions")


def approx_busiest_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find objects that account for about 0.5% or more of DDL requests, with estimated counts."""
    keys = ["obj_owner", "obj_name"]
    requests = (
        _read_log(spark, input_dir)
        .filter(oplog.is_schema_request())
        .filter(all_not_null(*keys))
    )
    heavy_hitters = estimates.heavy_hitters(
        deduplicate_log(requests, *keys), keys, BUSY_OBJECT_SHARE
    )
    return heavy_hitters.withColumnRenamed("count", "requests")


def unusual_access_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily anomaly scores per user from access hours, failed logins and DDL requests."""
    signals = {
        "failed_logins": policy.failed_login().condition,
        "ddl_requests": oplog.is_schema_request(),
    }
    return score_user_days(
        _read_log(spark, input_dir), signals, ANOMALY_SCORE_THRESHOLD
    )
