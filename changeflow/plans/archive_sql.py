"""DuckDB reference queries that the tests use to verify the archive jobs' results."""

ARCHIVED_RECORDS = """
SELECT DISTINCT source, seq, ts::DATE AS audit_date,
       CASE WHEN arrival < TIMESTAMP '2025-03-20' THEN 1
            WHEN arrival < TIMESTAMP '2025-03-21' THEN 2 ELSE 3 END AS load_no,
       ts, actor, action, object_name, employee_id
FROM (
    SELECT 'ops_log' AS source, seq, ts, actor, event AS action, obj_name AS object_name,
           received_at AS arrival
    FROM ops_log
    UNION ALL BY NAME
    SELECT 'employee_changes' AS source, seq, ts, actor, op AS action,
           coalesce(new_id, old_id) AS employee_id, ts AS arrival
    FROM employee_changes WHERE employee_id IS NOT NULL
)
"""

FIRST_LOAD = f"""
SELECT 1 AS load_no, NULL::TIMESTAMP AS cutoff, count(*) AS records FROM ({ARCHIVED_RECORDS})
"""
