"""DuckDB reference queries that define the expected output of the staff jobs in tests."""

from changeflow.plans.changes_sql import EMPLOYEES_AFTER_ALL_CHANGES

_HIRES = "(SELECT DISTINCT * FROM new_hires)"

# DuckDB's case mapping is one-to-one, so expand the sharp s to "SS" before uppercasing.
HIRE_OUTCOMES = f"""
WITH requests AS (
    SELECT *, CASE WHEN employee_id IS NULL THEN 'null_id'
                   WHEN employee_id IN (SELECT employee_id FROM employees)
                     OR seq > min(seq) OVER (PARTITION BY employee_id) THEN 'duplicate_id'
                   ELSE 'inserted' END AS outcome
    FROM {_HIRES}
), hired AS (
    SELECT seq, ts AS hire_date, 'IT_PROG' AS job_id,
           nullif(upper(replace(concat(first_name[1], last_name), 'ß', 'SS')), '') AS email,
           r.department_id IS NOT NULL AND d.department_id IS NULL AS unknown,
           unknown AND row_number() OVER w = 1 AS creates,
           CASE WHEN unknown THEN first_value(r.department_name) OVER w
                ELSE d.department_name END AS department_name
    FROM requests r LEFT JOIN departments d ON r.department_id = d.department_id
    WHERE outcome = 'inserted' WINDOW w AS (PARTITION BY r.department_id ORDER BY seq)
)
SELECT seq, outcome, employee_id, salary, department_id,
       coalesce(creates, false) AS created_department, email, hire_date, job_id, h.department_name
FROM requests LEFT JOIN hired h USING (seq)
"""

ASSIGNED_IDS = f"""
SELECT seq, new_id, new_id IN (SELECT employee_id FROM employees) AS collides, safe_id, last_name
FROM (
    SELECT *, row_number() OVER w + (SELECT count(*) FROM employees) AS new_id,
           row_number() OVER w + (SELECT coalesce(max(employee_id), 0) FROM employees) AS safe_id
    FROM {_HIRES} WINDOW w AS (ORDER BY seq)
)
"""

EMPLOYEES_WITH_HIRES = f"""
SELECT *, NULL::BIGINT AS source_seq FROM employees
UNION ALL BY NAME
SELECT employee_id, first_name, last_name, salary, department_id, ts AS hire_date,
       'IT_PROG' AS job_id, seq AS source_seq
FROM {_HIRES}
"""

EMPLOYEES_WITH_ADDED_COLUMN = f"""
SELECT employee_id, last_name, salary, NULL::VARCHAR AS test_col FROM employees
UNION ALL
SELECT employee_id, last_name, salary, strftime(ts, '%Y-%m-%d') FROM {_HIRES}
"""

WIDTH_CHECK_RESULTS = f"""
SELECT seq, employee_id, last_name AS test_col, 10 AS declared_width,
       CASE WHEN length(last_name) > 10 THEN 'too_long' ELSE 'appended' END AS status
FROM {_HIRES}
"""

SELECTED_EMPLOYEES = """
SELECT id::BIGINT AS employee_id, if(e.employee_id IS NULL, 'no_data_found', 'ok') AS status,
       first_name, last_name, salary,
       if(d.department_id IS NULL, 'no_data_found', 'ok') AS department_status, department_name
FROM (VALUES (100), (101), (105)) wanted(id)
LEFT JOIN employees e ON e.employee_id = id
LEFT JOIN departments d ON d.department_id = e.department_id
"""

BACKFILLED_DEPARTMENTS = """
SELECT *, NULL::BIGINT AS created_seq FROM departments
UNION ALL
SELECT department_id, first(department_name ORDER BY seq), min(seq)
FROM new_hires ANTI JOIN departments USING (department_id)
WHERE department_id IS NOT NULL GROUP BY department_id
"""

DEPARTMENT_UPDATE = """
SELECT employee_id, department_id,
       (e.salary + CASE WHEN department_id = 50 THEN 1000 ELSE 0 END)::DECIMAL(18, 2) AS salary,
       CASE WHEN department_id = 50 THEN e.salary END AS prior_salary,
       department_id IS NOT DISTINCT FROM 50 AS updated
FROM employees e
"""

EMPLOYEES_WITHIN_CAP = "SELECT * FROM employees WHERE salary <= 10000 OR salary IS NULL"

EMPLOYEES_WITH_DEPARTMENTS = """
SELECT employee_id, first_name, last_name, department_name
FROM employees JOIN departments USING (department_id)
"""

LAST_NAME_LOOKUPS = """
WITH names AS (
    SELECT n.last_name, count(e.employee_id) AS matches
    FROM (SELECT DISTINCT last_name FROM new_hires WHERE last_name IS NOT NULL) n
    LEFT JOIN employees e USING (last_name) GROUP BY ALL
)
SELECT n.*,
       CASE matches WHEN 0 THEN 'no_data_found' WHEN 1 THEN 'ok' ELSE 'too_many_rows' END AS status,
       employee_id, first_name, salary
FROM names n LEFT JOIN employees e ON e.last_name = CASE WHEN matches = 1 THEN n.last_name END
"""

EMPLOYEE_LOOKUPS = """
SELECT seq, emp_id, coalesce(status, 'no_data_found') AS status, salary, message
FROM (SELECT DISTINCT seq, emp_id FROM txn_log WHERE kind = 'DML')
LEFT JOIN (
    SELECT employee_id AS emp_id, 'ok' AS status, salary,
           concat('Employee Name: ', first_name) AS message
    FROM employees
) USING (emp_id)
"""

ALL_EMPLOYEES = "FROM employees"

EMPLOYEES_WITH_HIRE_DAY = (
    "SELECT *, hire_date::DATE::VARCHAR AS test_col FROM employees"
)

_END_OF_FEED = 2**63 - 1

# Recursively trace each final row back through its key changes to find its original id.
EDITED_EMPLOYEES_WITH_HIRE_DAY = f"""
WITH RECURSIVE final AS ({EMPLOYEES_AFTER_ALL_CHANGES}),
events AS (
    SELECT DISTINCT id, seq, CASE id WHEN new_id THEN old_id END AS came_from
    FROM employee_changes, unnest([old_id, new_id]) AS ids(id) WHERE old_id IS DISTINCT FROM new_id
),
stays AS (
    SELECT *, lead(seq, 1, {_END_OF_FEED}) OVER (PARTITION BY id ORDER BY seq) AS next_seq
    FROM events
),
trail AS (
    SELECT employee_id, employee_id AS id, {_END_OF_FEED} AS seq FROM final
    UNION ALL
    SELECT t.employee_id, s.came_from, s.seq
    FROM trail t JOIN stays s ON s.id = t.id AND t.seq > s.seq AND t.seq <= s.next_seq
),
origins AS (FROM trail QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY seq) = 1)
SELECT f.* REPLACE (if(f.salary >= 5000, f.salary + 1000, f.salary)::DECIMAL(18, 2) AS salary),
       h.test_col, 10 AS declared_width
FROM final f JOIN origins o ON o.employee_id = f.employee_id
LEFT JOIN ({EMPLOYEES_WITH_HIRE_DAY}) h ON h.employee_id = o.id
"""
