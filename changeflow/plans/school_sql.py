"""DuckDB reference queries that give the expected results of the student and course jobs in tests.

Jobs that parse client documents have no reference query because DuckDB accepts non-strict JSON.
"""

TRAINERS_AND_SUBJECTS = """
SELECT 'trainer' AS target_table, _id AS source_id, instructor AS stored_value FROM courses
UNION ALL
SELECT 'subject', _id, course_name FROM courses
"""

STUDENTS_BY_NAME = """
SELECT _id, name, age, scores.math, scores.science, _id = min(_id) OVER () AS is_first
FROM students WHERE name = 'Tavrin'
"""

COMPARISON_MATCHES = """
WITH s AS (SELECT _id, age, scores.math FROM students)
SELECT 'age_gt_20' AS filter_name, * FROM s WHERE age > 20
UNION ALL SELECT 'age_gte_20', * FROM s WHERE age >= 20
UNION ALL SELECT 'age_lt_22', * FROM s WHERE age < 22
UNION ALL SELECT 'age_lte_22', * FROM s WHERE age <= 22
UNION ALL SELECT 'age_ne_20', * FROM s WHERE age IS DISTINCT FROM 20
UNION ALL SELECT 'math_gte_80', * FROM s WHERE math >= 80
"""

LOGICAL_MATCHES = """
WITH s AS (SELECT _id, age, scores.math, scores.science FROM students)
SELECT 'all_of' AS filter_name, * FROM s WHERE math >= 80 AND science < 90
UNION ALL SELECT 'any_of', * FROM s WHERE age < 23 OR math >= 85
UNION ALL SELECT 'nested', * FROM s WHERE science >= 80 AND (math < 75 OR age > 22)
"""

COURSES_WITH_STUDENT = """
SELECT _id, course_name, instructor,
       coalesce(_id = min(_id) FILTER (instructor = 'Dr. Omsquith') OVER (), false)
           AS is_first_taught
FROM courses WHERE list_contains(students_enrolled, 3)
"""

_ENROLLMENTS = """(
    SELECT DISTINCT _id AS course_id, instructor, unnest(students_enrolled) AS student_id
    FROM courses
)"""

COURSE_SCORES = f"""
SELECT c._id AS course_id, count(s._id) AS enrolled, count(student_id) - enrolled AS unknown_ids,
       avg(scores.math::DOUBLE) AS avg_math, avg(scores.science::DOUBLE) AS avg_science
FROM courses c
LEFT JOIN {_ENROLLMENTS} e ON e.course_id = c._id
LEFT JOIN students s ON s._id = e.student_id
GROUP BY c._id
"""

STUDENT_ENROLLMENTS = f"""
SELECT _id AS student_id, count(course_id) AS course_count,
       count(DISTINCT instructor) AS instructor_count, min(course_id) AS first_course_id
FROM students LEFT JOIN {_ENROLLMENTS} e ON e.student_id = _id GROUP BY _id
"""
