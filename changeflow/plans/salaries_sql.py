"""DuckDB reference queries that give the expected results of the salary jobs in tests.

Each rule is an expression over the salary `s`, the department `d` and the commission `c`.
"""

_STAFF = """(
    SELECT employee_id, salary AS old_salary, salary::DECIMAL(30, 2) AS s, department_id AS d,
           commission_pct AS c
    FROM employees
)"""
_MONEY = "DECIMAL(18, 2)"

_ABOVE_THRESHOLD = "(s + if(s > 10000, 500, 0))"
_FROM_THRESHOLD = "(s + if(s >= 5000, 1000, 0))"
_THREE_TIERS = "(s + if(s > 20000, 100, if(s > 10000, 300, 500)))"
_FOUR_TIERS = "(s + if(s > 25000, 400, if(s > 20000, 100, if(s > 15000, 200, 300))))"
_BY_DEPARTMENT = "(s + coalesce(MAP {80: 100, 50: 200, 40: 300}[d], 0))"
_BY_BAND = """(s + if(d = 90 AND s >= 20000 AND s <= 25000, 1000, 0)
                 + if(d = 90 AND s >= 15000 AND s < 20000, 500, 0)
                 + if(d = 60 AND s >= 5000 AND s <= 10000, 300, 0))"""
_BAND_MIDDLE = "MAP {90: 20000, 40: 10000}[d]"
_IN_COMMISSION_BAND = f"coalesce(abs(s - {_BAND_MIDDLE}) <= 5000, false)"
_WITH_COMMISSION = f"round((s + if(s < {_BAND_MIDDLE}, 20, 0)) * (1 + c), 2)"
_BY_COMMISSION = f"if({_IN_COMMISSION_BAND}, {_WITH_COMMISSION}, s)"
_BONUS = "coalesce(MAP {10: 1000, 20: 1500, 30: 2000, 90: 3000}[d], 500)::BIGINT"

_REVIEW = {
    "above_threshold": _ABOVE_THRESHOLD,
    "from_threshold": _FROM_THRESHOLD,
    "three_tier": _THREE_TIERS,
    "four_tier": _FOUR_TIERS,
    "department": _BY_DEPARTMENT,
    "banded": _BY_BAND,
    "commission": _BY_COMMISSION,
}
_REVIEW_STEPS = f"WITH step0 AS {_STAFF}" + "".join(f""", step{step} AS (
        SELECT employee_id, old_salary, d, c, s AS before, {rule} AS s FROM step{step - 1}
    )""" for step, rule in enumerate(_REVIEW.values(), start=1))

REVIEWED_SALARIES = f"""
{_REVIEW_STEPS}
SELECT employee_id, old_salary, s::{_MONEY} AS new_salary, {_BONUS} AS bonus FROM step7
"""

REVIEW_EFFECTS = _REVIEW_STEPS + "UNION ALL".join(f"""
    SELECT {step} AS step, '{name}' AS rule, count(*) FILTER (s <> before) AS changed,
           count(before) - count(s) AS voided, coalesce(sum(s - before), 0)::DECIMAL(28, 2) AS cost
    FROM step{step}
    """ for step, name in enumerate(_REVIEW, start=1))

REPORT_LINES = """
SELECT employee_id, department_id,
       format(if(department_id = 50, 'Name: {} | Salary: {}', 'Salary for {} is: {}'),
              coalesce(first_name, ''),
              coalesce(rtrim(rtrim(salary::VARCHAR, '0'), '.'), '')) AS line
FROM employees WHERE department_id IN (50, 90)
"""

THRESHOLD_RAISES = f"""
SELECT employee_id, old_salary, {_ABOVE_THRESHOLD}::{_MONEY} AS new_salary,
       if(new_salary > s, 'Salary updated by 500', 'Salary not updated') AS message,
       {_FROM_THRESHOLD}::{_MONEY} AS variant_salary
FROM {_STAFF}
"""

TIERED_RAISES = f"""
SELECT employee_id, old_salary, {_THREE_TIERS}::{_MONEY} AS three_tier_salary,
       {_FOUR_TIERS}::{_MONEY} AS four_tier_salary
FROM {_STAFF}
"""

DEPARTMENT_BONUSES_AND_RAISES = f"""
SELECT employee_id, d AS department_id, {_BONUS} AS bonus, old_salary,
       {_BY_DEPARTMENT}::{_MONEY} AS new_salary,
       if(d IN (40, 50, 80), NULL, 'No such record') AS message
FROM {_STAFF}
"""

BANDED_RAISES = (
    f"SELECT employee_id, old_salary, {_BY_BAND}::{_MONEY} AS new_salary FROM {_STAFF}"
)

COMMISSION_RAISES = f"""
SELECT employee_id, old_salary, {_BY_COMMISSION}::{_MONEY} AS new_salary,
       {_IN_COMMISSION_BAND} AS in_band
FROM {_STAFF}
"""

RAISE_COSTS = f"""
WITH costs AS (
    SELECT d AS department_id, count(*) AS headcount, count(s) AS paid, sum(s) AS before,
           sum({_THREE_TIERS}) AS after, count(*) FILTER ({_THREE_TIERS} > 10000) AS over_cap
    FROM {_STAFF} GROUP BY d
)
SELECT department_id, department_name, headcount, coalesce(before, 0)::DECIMAL(28, 2) AS payroll,
       coalesce(after - before, 0)::DECIMAL(28, 2) AS raise_cost,
       round((after * 1000)::BIGINT // nullif(paid, 0) * 0.001, 2)::{_MONEY} AS avg_new_salary,
       over_cap
FROM costs LEFT JOIN departments USING (department_id)
"""

EMPLOYEES_AFTER_THRESHOLD_RAISE = """
SELECT * REPLACE (if(salary >= 5000, salary + 1000, salary)::DECIMAL(18, 2) AS salary)
FROM employees
"""
