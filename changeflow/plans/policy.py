"""Business rules: the limits, error codes, messages and rates used by the jobs."""

from decimal import Decimal

from pyspark.sql.functions import col

from changeflow.operators import oplog
from changeflow.operators.feeds import UPDATE
from changeflow.operators.refusals import Violation
from changeflow.operators.rules import AmountAdjuster, Band

# Constraints on row changes and DDL requests.
SALARY_CAP = 10_000
BUSINESS_HOURS = (8, 18)
GUARDED_OWNER, GUARDED_TABLE = "HR", "EMPLOYEES"
PROTECTED_TABLE = "AUDIT_LOG"
AUDITED_USER = "HR"
WRONG_PASSWORD_CODE = 1017

# Column definitions for the audit tables that have length limits.
DROP_LOG_COLUMNS = """
    object_name varchar(50), object_type varchar(30), dropped_by varchar(30),
    dropped_on timestamp_ntz
"""
USERNAME_COLUMN = "username varchar(30)"

# Bonus rate and job ID for new hires.
HIRE_BONUS_RATE = Decimal("0.10")
HIRE_JOB = "IT_PROG"

# The salary rules, in the order in which a salary review applies them. A band's group is a
# department, and its rate is the employee's commission.
SALARIES = AmountAdjuster(amount="salary", group="department_id", rate="commission_pct")
RAISE_ABOVE_THRESHOLD = [Band(above=10_000, add=500)]
RAISE_FROM_THRESHOLD = [Band(at_least=5_000, add=1_000)]
THREE_TIER_RAISE = [
    Band(up_to=10_000, add=500),
    Band(up_to=20_000, add=300),
    Band(add=100),
]
FOUR_TIER_RAISE = [
    Band(up_to=15_000, add=300),
    Band(up_to=20_000, add=200),
    Band(up_to=25_000, add=100),
    Band(add=400),
]
DEPARTMENT_RAISE = [
    Band(group=80, add=100),
    Band(group=50, add=200),
    Band(group=40, add=300),
]
BANDED_RAISE = [
    Band(group=90, at_least=20_000, up_to=25_000, add=1_000),
    Band(group=90, at_least=15_000, up_to=20_000, add=500),
    Band(group=60, at_least=5_000, up_to=10_000, add=300),
]
COMMISSION_RAISE = [
    Band(group=90, at_least=20_000, up_to=25_000, times_rate=True),
    Band(group=90, at_least=15_000, up_to=20_000, add=20, times_rate=True),
    Band(group=40, at_least=10_000, up_to=15_000, times_rate=True),
    Band(group=40, at_least=5_000, up_to=10_000, add=20, times_rate=True),
]
SALARY_REVIEW = {
    "above_threshold": RAISE_ABOVE_THRESHOLD,
    "from_threshold": RAISE_FROM_THRESHOLD,
    "three_tier": THREE_TIER_RAISE,
    "four_tier": FOUR_TIER_RAISE,
    "department": DEPARTMENT_RAISE,
    "banded": BANDED_RAISE,
    "commission": COMMISSION_RAISE,
}

# Bonus by department ID, and the default for unlisted departments.
DEPARTMENT_BONUSES = {10: 1_000, 20: 1_500, 30: 2_000, 90: 3_000}
DEFAULT_BONUS = 500


def salary_over_cap() -> Violation:
    """Return the rule matching updates with a salary above the cap, even if it is unchanged."""
    return Violation(
        "salary_over_cap",
        -20001,
        "Error: Salary cannot exceed 10,000. Update rejected.",
        (col("op") == UPDATE) & (col("new_row.salary") > SALARY_CAP),
    )


def out_of_hours_alter() -> Violation:
    """Return the rule matching an ALTER on the guarded table outside business hours.

    Business hours are the same every day of the week.
    """
    return Violation(
        "out_of_hours_alter",
        -20002,
        "Error: ALTER on hr.employees is not allowed outside business hours (8AM-6PM).",
        oplog.is_out_of_hours_alter(GUARDED_OWNER, GUARDED_TABLE, BUSINESS_HOURS),
    )


def protected_drop() -> Violation:
    """Return the rule matching a DROP of any object with the protected table's name."""
    return Violation(
        "protected_drop",
        -20003,
        "Warning: The audit_log table is protected and cannot be dropped.",
        oplog.is_protected_drop(PROTECTED_TABLE),
    )


def failed_login() -> Violation:
    """Return the rule matching login attempts with a wrong password."""
    return Violation(
        "failed_login",
        WRONG_PASSWORD_CODE,
        "Wrong user name or password.",
        oplog.is_server_error(WRONG_PASSWORD_CODE),
    )


def schema_violations() -> list[Violation]:
    """Return the rules for rejecting DDL requests."""
    return [out_of_hours_alter(), protected_drop()]


def operations_violations() -> list[Violation]:
    """Return all rules that apply to operations log events."""
    return [*schema_violations(), failed_login()]
