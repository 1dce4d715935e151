"""DuckDB reference queries that give the expected results of the change feed jobs in tests."""

_FIELDS = [
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "job_id",
    "salary",
    "commission_pct",
    "department_id",
]

_FEED = "(SELECT DISTINCT * FROM employee_changes)"
_EXCEEDS_SALARY_CAP = "coalesce(op = 'Update' AND new_row.salary > 10000, false)"


def _versions(feed: str) -> str:
    """Build SQL for all row versions. Snapshot rows have no `seq`; tombstones are not `present`."""
    return f"""(
        SELECT *, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, true AS present FROM employees
        UNION ALL BY NAME
        SELECT new_id AS employee_id, unnest(new_row), seq, ts, true AS present
        FROM {feed} WHERE new_id IS NOT NULL
        UNION ALL BY NAME
        SELECT old_id AS employee_id, seq, ts, false AS present
        FROM {feed} WHERE old_id IS NOT NULL AND old_id IS DISTINCT FROM new_id
    )"""


def _final_rows(feed: str) -> str:
    return f"""
    SELECT employee_id, {", ".join(_FIELDS)}, seq AS last_seq FROM {_versions(feed)}
    QUALIFY present
        AND row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC NULLS LAST) = 1
    """


def employees_before(cutoff: str) -> str:
    """Build SQL for the employees table, with `last_seq`, with changes before `cutoff` applied."""
    return _final_rows(f"(FROM {_FEED} WHERE ts < TIMESTAMP '{cutoff}')")


NAME_AUDIT = f"""
SELECT seq, new_row.last_name AS new_name, old_row.last_name AS old_name, actor AS user_name,
       ts AS entry_date, op AS operation
FROM {_FEED} WHERE coalesce(old_id, new_id) IS NOT NULL
"""

DESCRIBED_NAME_AUDIT = f"""
SELECT *, upper(strftime(entry_date, '%d/%b/%Y %H:%M:%S')) AS entry_text,
       CASE operation WHEN 'Insert' THEN 'Inserted' WHEN 'Update' THEN 'Updated'
                      WHEN 'Delete' THEN 'Deleted' END || ' by ' || user_name AS message,
       CASE operation WHEN 'Insert' THEN 'You Just Inserted a Row Mr.' || user_name END AS greeting
FROM ({NAME_AUDIT})
"""

EMPLOYEES_AFTER_ALL_CHANGES = f"SELECT * EXCLUDE (last_seq) FROM ({_final_rows(_FEED)})"

EMPLOYEES_AT_PAST_MOMENT = employees_before("2025-03-22")

EMPLOYEES_AFTER_ACCEPTED_CHANGES = f"""
WITH accepted AS (
    SELECT * FROM {_FEED} QUALIFY NOT bool_or({_EXCEEDS_SALARY_CAP}) OVER (PARTITION BY stmt_id)
)
{_final_rows("accepted")}
"""

HIRE_BONUSES = f"""
SELECT seq, new_id AS employee_id, round(new_row.salary * 0.1)::BIGINT AS bonus, ts AS bonus_date
FROM {_FEED} WHERE op = 'Insert' AND new_id IS NOT NULL
"""

SALARY_CAP_RESULTS = f"""
SELECT seq, stmt_id, op, {_EXCEEDS_SALARY_CAP} AS offends,
       bool_or(offends) OVER (PARTITION BY stmt_id) AS rejected,
       CASE WHEN rejected THEN -20001 END AS error_code,
       CASE WHEN rejected THEN 'Error: Salary cannot exceed 10,000. Update rejected.' END AS message
FROM {_FEED}
"""

DELETED_EMPLOYEES = f"""
SELECT seq, old_id AS employee_id, old_row.first_name, old_row.last_name, old_row.salary,
       old_row.job_id, actor AS deleted_by, ts AS deleted_on
FROM {_FEED} WHERE op = 'Delete' AND old_id IS NOT NULL
"""

STATEMENT_ROW_COUNTS = f"""
SELECT stmt_id, first(op ORDER BY seq) AS op, first(actor ORDER BY seq) AS actor,
       first(ts ORDER BY seq) AS ts, count(coalesce(old_id, new_id)) AS rows_affected,
       'Total rows affected: ' || rows_affected AS message
FROM {_FEED} GROUP BY stmt_id
"""

EMPLOYEE_HISTORY = f"""
SELECT employee_id, count(*) FILTER (present) OVER w AS version_no, ts AS valid_from,
       lead(ts) OVER w AS valid_to, valid_to IS NULL AS is_current, job_id, salary, department_id
FROM {_versions(_FEED)}
WINDOW w AS (PARTITION BY employee_id ORDER BY seq NULLS FIRST)
QUALIFY present
"""


def _field_change(field: str) -> str:
    old, new = (
        f"{prefix}_row.{field}" if field in _FIELDS else f"{prefix}_id"
        for prefix in ("old", "new")
    )
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')" if field == "hire_date" else "{}::VARCHAR"
    )
    return f"""
    SELECT seq, '{field}' AS field_name, {cast_template.format(old)} AS old_value,
           {cast_template.format(new)} AS new_value, actor, ts
    FROM {_FEED} WHERE old_id IS NOT NULL AND new_id IS NOT NULL AND {old} IS DISTINCT FROM {new}
    """


CHANGED_FIELDS = "UNION ALL".join(map(_field_change, ["employee_id", *_FIELDS]))

REPLICA_DRIFT = f"""
WITH periods AS (
    SELECT *, lead(seq) OVER (PARTITION BY employee_id ORDER BY seq NULLS FIRST) AS ended_by
    FROM {_versions(_FEED)} QUALIFY present
)
SELECT c.seq, c.old_id, c.new_id,
       CASE WHEN c.old_id IS NOT NULL AND o.employee_id IS NULL THEN 'missing_row'
            WHEN c.old_id IS NOT NULL
             AND ({" OR ".join(f"o.{f} IS DISTINCT FROM c.old_row.{f}" for f in _FIELDS)})
            THEN 'stale_image'
            WHEN n.employee_id IS NOT NULL AND c.old_id IS DISTINCT FROM c.new_id
            THEN 'duplicate_key' END AS problem
FROM {_FEED} c
LEFT JOIN periods o ON o.employee_id = c.old_id AND o.ended_by = c.seq
LEFT JOIN periods n ON n.employee_id = c.new_id AND n.ended_by = c.seq
WHERE problem IS NOT NULL
"""

DAILY_PAYROLL = f"""
WITH movements AS (
    SELECT old_row.department_id, ts::DATE AS day, -1 AS heads, -old_row.salary AS pay
    FROM {_FEED} WHERE old_id IS NOT NULL
    UNION ALL
    SELECT new_row.department_id, ts::DATE, 1, new_row.salary FROM {_FEED} WHERE new_id IS NOT NULL
    UNION ALL
    SELECT department_id, NULL, 1, salary FROM employees
)
SELECT d.department_id, d.day AS change_date, sum(heads)::BIGINT AS headcount,
       coalesce(sum(pay), 0)::DECIMAL(28, 2) AS payroll
FROM (SELECT DISTINCT department_id, day FROM movements WHERE day IS NOT NULL) d
JOIN movements m ON m.department_id IS NOT DISTINCT FROM d.department_id
                AND (m.day IS NULL OR m.day <= d.day)
GROUP BY ALL
"""
