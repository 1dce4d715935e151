"""Audit tables derived from an operations log.

The log contains server events and DDL requests: `seq`, `ts`, `actor`, `event`, the request's target
object (`obj_owner`, `obj_type`, `obj_name`) and the `error_code` of a server error.
Requests are logged before validation. The audit tables are simple projections that retain `seq`,
so redelivered rows can be deduplicated either upstream or downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, zeroifnull

from changeflow.functions.predicates import all_not_null
from changeflow.functions.times import clock_text, is_outside_hours, whole_seconds
from changeflow.operators.joins import join_null_safe
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.refusals import Violation, first_violation

SCHEMA_EVENTS = ("CREATE", "ALTER", "DROP", "TRUNCATE", "GRANT", "REVOKE", "COMMENT")
OBJECT = ["obj_owner", "obj_type", "obj_name"]


def is_event(*events: str) -> Column:
    return col("event").isin(*events)


def is_schema_request() -> Column:
    return is_event(*SCHEMA_EVENTS)


def is_server_error(error_code: int) -> Column:
    return is_event("SERVERERROR") & (col("error_code") == error_code)


def is_out_of_hours_alter(
    owner: str, name: str, allowed_hours: tuple[int, int]
) -> Column:
    """Match an `ALTER` of the given object outside `allowed_hours`, on any day of the week."""
    is_target = (col("obj_owner") == owner) & (col("obj_name") == name)
    return is_event("ALTER") & is_target & is_outside_hours(col("ts"), *allowed_hours)


def is_protected_drop(*names: str) -> Column:
    """Match a `DROP` of any object named in `names`, regardless of owner or type."""
    return is_event("DROP") & col("obj_name").isin(*names)


def validate_schema_requests(
    log: DataFrame, violations: Sequence[Violation]
) -> DataFrame:
    """Return the DDL requests, with `refusal_code` and `message` set on those violating a rule."""
    requests = log.filter(is_schema_request()).select(
        "seq", "ts", "actor", "event", *OBJECT
    )
    return requests.withColumns(
        {
            "refusal_code": first_violation(violations, "code"),
            "message": first_violation(violations, "message"),
        }
    )


def ddl_audit(log: DataFrame, actor: str) -> DataFrame:
    """Return all DDL requests issued by `actor`."""
    return log.filter(is_schema_request() & (col("actor") == actor)).select(
        "seq",
        col("ts").alias("ddl_date"),
        col("actor").alias("ddl_user"),
        col("obj_type").alias("object_type"),
        col("obj_name").alias("object_name"),
        "event",
    )


def is_table_creation() -> Column:
    return is_event("CREATE") & (col("obj_type") == "TABLE")


def table_creations(log: DataFrame) -> DataFrame:
    """Return the table name, user and timestamp of each `CREATE TABLE` request."""
    return log.filter(is_table_creation()).select(
        "seq",
        col("obj_name").alias("table_name"),
        col("actor").alias("created_by"),
        col("ts").alias("creation_time"),
    )


def drop_log_columns() -> dict[str, Column]:
    """Return the expressions that map a request to the drop log's columns."""
    return {
        "object_name": col("obj_name"),
        "object_type": col("obj_type"),
        "dropped_by": col("actor"),
        "dropped_on": whole_seconds(col("ts")),
    }


def drop_log(log: DataFrame) -> DataFrame:
    """Return the object, user and timestamp of each `DROP` request."""
    columns = drop_log_columns()
    return log.filter(is_event("DROP")).withColumns(columns).select("seq", *columns)


def startup_audit(log: DataFrame) -> DataFrame:
    """Return server startup events, with the time of day formatted as a string."""
    return _event_times(log.filter(is_event("STARTUP")))


def logon_audit(log: DataFrame, actor: str) -> DataFrame:
    """Return the logon events for `actor`, with the logoff columns set to null."""
    logons = _event_times(log.filter(is_event("LOGON") & (col("actor") == actor)))
    return logons.withColumns(
        {
            "logoff_date": lit(None).cast("timestamp_ntz"),
            "logoff_time_text": lit(None).cast("string"),
        }
    )


def _event_times(events: DataFrame) -> DataFrame:
    return events.select(
        "seq",
        col("actor").alias("username"),
        "event",
        col("ts").alias("event_date"),
        clock_text(col("ts")).alias("time_text"),
    )


def failed_logins(log: DataFrame, error_code: int) -> DataFrame:
    """Return the user and timestamp of each failed login, identified by its server `error_code`."""
    return log.filter(is_server_error(error_code)).select(
        "seq", col("actor").alias("username"), col("ts").alias("attempt_time")
    )


def live_objects(log: DataFrame) -> DataFrame:
    """Return the objects whose latest `CREATE` or `DROP` event in `log` is a `CREATE`.

    Includes the timestamp and user of the latest creation, the total number of creations, and the
    number of `ALTER` requests since the latest one. Filter rejected drops out of `log` first.
    """
    object_events = log.filter(all_not_null(*OBJECT))
    lifecycle_events = deduplicate_log(
        object_events.filter(is_event("CREATE", "DROP")),
        *OBJECT,
        "event",
        "ts",
        "actor",
    )
    existing_objects = (
        lifecycle_events.groupBy(*OBJECT)
        .agg(
            F.max(struct("seq", "event", "ts", "actor")).alias("last"),
            count_if(is_event("CREATE")).alias("times_created"),
        )
        .filter(col("last.event") == "CREATE")
    )
    latest_creations = (
        object_events.filter(is_event("CREATE"))
        .groupBy(*OBJECT)
        .agg(F.max("seq").alias("created"))
    )
    alters = join_null_safe(
        object_events.filter(is_event("ALTER")), latest_creations, OBJECT, "inner"
    )
    alters_since_creation = deduplicate_log(
        alters.filter(col("seq") > col("created")), *OBJECT
    )
    alter_counts = alters_since_creation.groupBy(*OBJECT).count()
    return existing_objects.join(alter_counts, OBJECT, "left").select(
        *OBJECT,
        col("last.ts").alias("created_at"),
        col("last.actor").alias("created_by"),
        "times_created",
        zeroifnull("count").alias("alter_requests"),
    )
