"""DuckDB reference queries that define the expected final output of the streaming jobs in tests."""

from changeflow.plans.operations_sql import (
    POLICY_VIOLATIONS,
    SCHEMA_REQUEST_RESULTS,
    sessions_of,
)
from changeflow.plans.transactions_sql import RESOLVED_CHANGES

POLICY_ALERTS = f"""
SELECT seq, ts, actor,
       CASE code WHEN -20002 THEN 'out_of_hours_alter' WHEN -20003 THEN 'protected_drop'
                 ELSE 'failed_login' END AS alert,
       code
FROM ({POLICY_VIOLATIONS})
"""

SCHEMA_AUDIT = f"""
SELECT seq, ts AS ddl_date, actor AS ddl_user, obj_type AS object_type, obj_name AS object_name,
       event
FROM ({SCHEMA_REQUEST_RESULTS}) WHERE in_schema_audit
"""

HOURLY_FAILED_LOGINS = f"""
SELECT date_trunc('hour', ts) AS hour_start, actor AS username, count(*) AS attempts,
       max(ts) AS last_attempt
FROM ({POLICY_VIOLATIONS}) WHERE code = 1017 GROUP BY ALL
"""

CLOSED_ON_TIME_SESSIONS = f"""
FROM ({sessions_of("(SELECT DISTINCT * FROM ops_log WHERE received_at <= ts + INTERVAL 1 HOUR)")})
WHERE logoff_time IS NOT NULL
"""

COMMITTED_CHANGES = f"""
SELECT seq, session_id, commit_seq, op, emp_id, salary
FROM ({RESOLVED_CHANGES}) WHERE status = 'committed'
"""
