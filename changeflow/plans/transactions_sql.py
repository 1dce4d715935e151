"""DuckDB reference queries that define the expected output of the transaction jobs in tests."""

RESOLVED_CHANGES = """
WITH log AS (
    SELECT *, kind IN ('COMMIT', 'ROLLBACK') OR kind = 'DML' AND coalesce(
               arg_max(kind, seq) FILTER (kind IN ('AUTOCOMMIT_ON', 'AUTOCOMMIT_OFF'))
               OVER (PARTITION BY session_id ORDER BY seq) = 'AUTOCOMMIT_ON', false) AS ends
    FROM (SELECT DISTINCT * FROM txn_log)
), numbered AS (
    SELECT *, count(*) FILTER (ends) OVER (PARTITION BY session_id ORDER BY seq) + 1 - ends::INT
              AS txn_no
    FROM log
), undone_spans AS (
    SELECT r.session_id, r.txn_no, max(s.seq) AS since, r.seq AS until
    FROM numbered r JOIN numbered s USING (session_id, txn_no, savepoint_name)
    WHERE r.kind = 'ROLLBACK_TO' AND s.kind = 'SAVEPOINT' AND s.seq < r.seq GROUP BY ALL
)
SELECT d.*, e.seq AS end_seq, e.ts AS ended_at,
       CASE WHEN e.kind = 'ROLLBACK' THEN 'rolled_back' WHEN e.ends THEN 'committed'
            ELSE 'open' END AS outcome,
       coalesce(u.status, outcome) AS status,
       CASE WHEN u.status IS NULL AND outcome = 'committed' THEN e.seq END AS commit_seq
FROM numbered d
LEFT JOIN (FROM numbered WHERE ends) e ON e.session_id = d.session_id AND e.txn_no = d.txn_no
LEFT JOIN (
    SELECT DISTINCT seq, 'undone' AS status
    FROM numbered JOIN undone_spans USING (session_id, txn_no) WHERE seq BETWEEN since AND until
) u ON u.seq = d.seq
WHERE d.kind = 'DML'
"""

_COMMITTED_WRITES = (
    f"(FROM ({RESOLVED_CHANGES}) WHERE status = 'committed' AND emp_id IS NOT NULL)"
)


def _build_apply_writes_sql(writes: str) -> str:
    return f"""
    SELECT emp_id, emp_name, salary, commit_seq
    FROM (SELECT employee_id AS emp_id, first_name AS emp_name, salary FROM employees
          UNION ALL BY NAME FROM {writes})
    QUALIFY op IS DISTINCT FROM 'Delete'
        AND row_number() OVER (
            PARTITION BY emp_id ORDER BY commit_seq DESC NULLS LAST, seq DESC
        ) = 1
    """


COMMITTED_TABLE = _build_apply_writes_sql(_COMMITTED_WRITES)

COMMITTED_AUDIT = f"""
WITH versions AS (
    SELECT *, CASE WHEN op IS DISTINCT FROM 'Delete'
                   THEN struct_pack(emp_name, salary) END AS stored
    FROM (SELECT employee_id AS emp_id, first_name AS emp_name, salary FROM employees
          UNION ALL BY NAME FROM {_COMMITTED_WRITES})
), steps AS (
    SELECT *, lag(stored) OVER (PARTITION BY emp_id ORDER BY commit_seq NULLS FIRST, seq) AS prior
    FROM versions
)
SELECT seq, commit_seq, emp_id, actor, ts,
       CASE WHEN stored IS NULL THEN 'Delete' WHEN prior IS NULL THEN 'Insert'
            ELSE 'Update' END AS operation,
       prior.emp_name AS old_name, prior.salary AS old_salary,
       stored.emp_name AS new_name, stored.salary AS new_salary
FROM steps WHERE seq IS NOT NULL AND coalesce(stored, prior) IS NOT NULL
"""

TABLE_AS_OF_TIMESTAMP = f"""
SELECT emp_id, emp_name, salary
FROM ({_build_apply_writes_sql(f"(FROM {_COMMITTED_WRITES} WHERE ended_at < TIMESTAMP '2025-03-22')")})
"""

CHANGE_STATUSES = (
    f"SELECT seq, session_id, txn_no, status, commit_seq FROM ({RESOLVED_CHANGES})"
)

TRANSACTION_SUMMARY = f"""
SELECT min(seq) AS first_seq, session_id, first(ts ORDER BY seq) AS started_at, end_seq, ended_at,
       outcome, count(*) AS dml_rows, count(*) FILTER (status = 'undone') AS undone_rows
FROM ({RESOLVED_CHANGES}) GROUP BY session_id, txn_no, end_seq, ended_at, outcome
"""

LOST_UPDATES = f"""
WITH writes AS {_COMMITTED_WRITES}
SELECT w.seq, w.session_id, w.emp_id, w.commit_seq, count(*) AS overwritten,
       max(o.seq) AS last_overwritten_seq
FROM writes w
JOIN writes o ON o.emp_id = w.emp_id AND o.commit_seq > w.seq AND o.commit_seq < w.commit_seq
GROUP BY ALL
"""
