"""DuckDB reference queries that give the expected results of the operations log jobs in tests."""

_LOG = "(SELECT DISTINCT * FROM ops_log)"
_CHANGES = "(SELECT DISTINCT * FROM employee_changes)"

_IS_REQUEST = (
    "event IN ('CREATE', 'ALTER', 'DROP', 'TRUNCATE', 'GRANT', 'REVOKE', 'COMMENT')"
)
_IS_FAILURE = "(event = 'SERVERERROR' AND error_code = 1017)"
_VIOLATION_CODE = f"""
CASE WHEN event = 'ALTER' AND obj_owner = 'HR' AND obj_name = 'EMPLOYEES'
      AND hour(ts) NOT BETWEEN 8 AND 17 THEN -20002
     WHEN event = 'DROP' AND obj_name = 'AUDIT_LOG' THEN -20003
     WHEN {_IS_FAILURE} THEN 1017 END
"""


def sessions_of(log: str) -> str:
    """Build SQL for one session per logon. Durations round to 0.01 min (600,000 microseconds)."""
    return f"""
    WITH grouped AS (
        SELECT *, event = 'LOGOFF' AND actor IS NOT NULL AS closes,
               sum(closes::INT) OVER (PARTITION BY actor ORDER BY ts DESC, seq DESC) AS logoffs_left
        FROM {log} WHERE event IN ('LOGON', 'LOGOFF')
    ), closings AS (
        SELECT actor, logoffs_left, max(ts) FILTER (closes) AS logoff_time,
               epoch_us(logoff_time) - epoch_us(max(ts) FILTER (event = 'LOGON')) AS microseconds
        FROM grouped GROUP BY actor, logoffs_left
    )
    SELECT seq, actor AS username, ts AS logon_time, logoff_time,
           ((microseconds + 300000) // 600000 * 0.01)::DECIMAL(18, 2) AS duration_minutes
    FROM grouped LEFT JOIN closings USING (actor, logoffs_left) WHERE event = 'LOGON'
    """


SESSIONS = sessions_of(_LOG)

POLICY_VIOLATIONS = f"""
SELECT seq, ts, actor, {_VIOLATION_CODE} AS code FROM {_LOG} WHERE code IS NOT NULL
"""

SCHEMA_REQUEST_RESULTS = f"""
SELECT seq, ts, actor, event, obj_type, obj_name, {_VIOLATION_CODE} AS refusal_code,
       refusal_code IS NULL AND actor IS NOT DISTINCT FROM 'HR' AS in_schema_audit,
       event = 'CREATE' AND obj_type IS NOT DISTINCT FROM 'TABLE' AS in_audit_log,
       refusal_code IS NULL AND event = 'DROP' AND NOT coalesce(
           length(obj_name) > 50 OR length(obj_type) > 30 OR length(actor) > 30, false
       ) AS in_drop_log
FROM {_LOG} WHERE {_IS_REQUEST}
"""

ACCESS_RECORDS = f"""
SELECT 'startup_audit' AS log_name, seq, actor AS username, ts AS event_time,
       strftime(ts, '%H:%M:%S') AS time_text, NULL::TIMESTAMP AS logoff_time,
       NULL::DECIMAL(18, 2) AS duration_minutes
FROM {_LOG} WHERE event = 'STARTUP'
UNION ALL
SELECT 'logon_audit', seq, actor, ts, strftime(ts, '%H:%M:%S'), NULL, NULL
FROM {_LOG} WHERE event = 'LOGON' AND actor = 'HR'
UNION ALL
SELECT 'failed_logins', seq, actor, ts, NULL, NULL, NULL
FROM {_LOG} WHERE {_IS_FAILURE} AND coalesce(length(actor), 0) <= 30
UNION ALL
SELECT 'user_activity_log', seq, username, logon_time, NULL, logoff_time, duration_minutes
FROM ({SESSIONS}) WHERE coalesce(length(username), 0) <= 30
UNION ALL
SELECT 'quarantine', seq, actor, ts, NULL, NULL, NULL
FROM {_LOG} WHERE (event = 'LOGON' OR {_IS_FAILURE}) AND length(actor) > 30
"""

CHECKED_DROPS = f"""
SELECT seq, obj_name AS object_name, obj_type AS object_type, actor AS dropped_by,
       date_trunc('second', ts) AS dropped_on,
       nullif(concat_ws(',', CASE WHEN length(obj_name) > 50 THEN 'object_name' END,
                             CASE WHEN length(obj_type) > 30 THEN 'object_type' END,
                             CASE WHEN length(actor) > 30 THEN 'dropped_by' END), '') AS too_long,
       too_long IS NULL AS accepted
FROM {_LOG} WHERE event = 'DROP' AND obj_name IS DISTINCT FROM 'AUDIT_LOG'
"""

LATEST_OPEN_SESSIONS = f"""
SELECT username, last(seq ORDER BY logon_time, seq) AS logon_seq, max(logon_time) AS logon_time,
       count(*) AS open_sessions
FROM ({SESSIONS}) WHERE logoff_time IS NULL AND username IS NOT NULL GROUP BY username
"""

PEAK_USERS_ONLINE = f"""
WITH spells AS (
    SELECT min(logon_time) AS since, logoff_time AS until
    FROM ({SESSIONS}) WHERE username IS NOT NULL GROUP BY username, logoff_time
), changes AS (
    SELECT since AS ts, 1 AS change FROM spells
    UNION ALL SELECT until, -1 FROM spells WHERE until IS NOT NULL
    UNION ALL SELECT ts, 0 FROM ops_log WHERE event IN ('LOGON', 'LOGOFF') AND actor IS NOT NULL
)
SELECT ts::DATE AS activity_date, max(online)::BIGINT AS peak_users,
       first(ts ORDER BY online DESC, ts) AS peak_at
FROM (SELECT ts, sum(change) OVER (ORDER BY ts) AS online FROM changes) GROUP BY activity_date
"""

CHANGES_BY_SESSION = f"""
WITH spans AS (
    SELECT *, lead(logon_time) OVER (PARTITION BY username ORDER BY logon_time, seq) AS next_logon
    FROM ({SESSIONS})
)
SELECT c.seq, c.actor, c.ts, s.seq AS logon_seq, s.logon_time
FROM {_CHANGES} c
LEFT JOIN spans s ON s.username = c.actor AND c.ts < coalesce(s.next_logon, 'infinity')
                 AND c.ts BETWEEN s.logon_time AND coalesce(s.logoff_time, 'infinity')
WHERE coalesce(c.old_id, c.new_id) IS NOT NULL
"""

FAILED_LOGIN_BURSTS = f"""
WITH failures AS (
    SELECT actor, ts,
           ts > lag(ts) OVER (PARTITION BY actor ORDER BY ts) + INTERVAL 600 SECOND AS after_gap
    FROM {_LOG} WHERE {_IS_FAILURE}
), bursts AS (
    SELECT actor AS username, min(ts) AS first_attempt, max(ts) AS last_attempt,
           count(*) AS attempts
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY actor ORDER BY ts) AS burst
          FROM failures)
    GROUP BY actor, burst HAVING attempts >= 5
)
SELECT *, EXISTS (
    FROM ops_log WHERE event = 'LOGON' AND actor = username
     AND ts BETWEEN last_attempt AND last_attempt + INTERVAL 600 SECOND
) AS then_logged_on
FROM bursts
"""

LIVE_OBJECTS = f"""
WITH requests AS (
    SELECT *, max(seq) FILTER (event <> 'ALTER')
              OVER (PARTITION BY obj_owner, obj_type, obj_name) AS last_seq
    FROM {_LOG}
    WHERE (event IN ('CREATE', 'ALTER') OR event = 'DROP' AND obj_name <> 'AUDIT_LOG')
      AND obj_owner IS NOT NULL AND obj_type IS NOT NULL AND obj_name IS NOT NULL
)
SELECT obj_owner, obj_type, obj_name, ts AS created_at, actor AS created_by,
       count(*) FILTER (event = 'CREATE') OVER w AS times_created,
       count(*) FILTER (seq > last_seq) OVER w AS alter_requests
FROM requests WINDOW w AS (PARTITION BY obj_owner, obj_type, obj_name)
QUALIFY seq = last_seq AND event = 'CREATE'
"""

DAILY_USER_ACTIVITY = f"""
SELECT actor AS username, ts::DATE AS activity_date, count(*) FILTER (event = 'LOGON') AS logons,
       count(*) FILTER ({_IS_FAILURE}) AS failed_logins,
       count(*) FILTER ({_IS_REQUEST}) AS ddl_requests,
       count(coalesce(old_id, new_id)) AS rows_changed,
       count(*) FILTER (kind = 'COMMIT') AS commits,
       count(*) FILTER (kind = 'ROLLBACK') AS rollbacks
FROM ({_LOG} UNION ALL BY NAME {_CHANGES} UNION ALL BY NAME SELECT DISTINCT * FROM txn_log)
WHERE actor IS NOT NULL GROUP BY ALL
"""

VIOLATIONS_BY_USER = f"""
SELECT actor AS username, code, count(*) AS violations, min(ts) AS first_seen, max(ts) AS last_seen
FROM ({POLICY_VIOLATIONS}) GROUP BY ALL
UNION ALL
SELECT actor, -20001, count(DISTINCT stmt_id), min(ts), max(ts)
FROM employee_changes WHERE op = 'Update' AND new_row.salary > 10000 GROUP BY actor
"""
