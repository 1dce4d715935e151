"""Set-based salary adjustments for all employees, and the salary reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from changeflow.functions.numbers import avg_money, sum_money
from changeflow.functions.text import concat_text, number_text
from changeflow.operators.rules import Rule, value_by_group
from changeflow.plans import policy
from changeflow.plans.policy import SALARIES
from changeflow.sources.output import Output, Release
from changeflow.sources.tables import scan_table

# Report line labels by department id: (first name prefix, salary prefix).
REPORT_LABELS = {50: ("Name: ", " | Salary: "), 90: ("Salary for ", " is: ")}


def _read_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `employees`, preserving the original salary in `old_salary`."""
    return scan_table(spark, input_dir, "employees").withColumn(
        "old_salary", col("salary")
    )


def _bonus() -> Column:
    bonus = value_by_group(
        "department_id", policy.DEPARTMENT_BONUSES, policy.DEFAULT_BONUS
    )
    return bonus.cast("bigint").alias("bonus")


def _build_report(employees: DataFrame) -> DataFrame:
    lines = {
        department: concat_text(
            name_label, col("first_name"), salary_label, number_text(col("salary"))
        )
        for department, (name_label, salary_label) in REPORT_LABELS.items()
    }
    line = value_by_group("department_id", lines, None).alias("line")
    report_employees = employees.filter(col("department_id").isin(*REPORT_LABELS))
    return report_employees.select("employee_id", "department_id", line)


def _write_report(release: Release, report: DataFrame) -> None:
    for department in REPORT_LABELS:
        lines = report.filter(col("department_id") == department).select("line")
        release.replace(f"report_{department}", lines, file_format="text")


def _publish_raise(
    employees: DataFrame, rule: Rule, output_dir: str | None
) -> DataFrame:
    """Publish `employees` with `rule` applied, and return the input with a `new_salary` column."""
    updated = SALARIES.apply(employees, rule).drop("old_salary")
    Output(employees.sparkSession, output_dir).publish(employees=updated)
    return employees.withColumn("new_salary", SALARIES.adjusted(rule))


def salary_review_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all salary rules in order, each to the previous rule's output, and assign bonuses.

    Publishes the updated `employees`, `raises` (old salary, new salary and bonus) and the text
    reports `report_50` and `report_90`, which use the new salaries. Returns `raises`.
    """
    reviewed = SALARIES.apply(
        _read_employees(spark, input_dir), *policy.SALARY_REVIEW.values()
    )
    new_salary = col("salary").alias("new_salary")
    with Output(spark, output_dir).release() as release:
        release.replace("employees", reviewed.drop("old_salary"))
        release.replace(
            "raises", reviewed.select("employee_id", "old_salary", new_salary, _bonus())
        )
        _write_report(release, _build_report(reviewed))
    return release.read("raises")


def salary_review_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the salary review, returning each rule's cost and number of changed salaries.

    `voided` counts the salaries that a rule sets to null because the commission is null.
    """
    return SALARIES.effects(_read_employees(spark, input_dir), policy.SALARY_REVIEW)


def report_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the text reports `report_50` and `report_90`, one line per employee."""
    report = _build_report(_read_employees(spark, input_dir))
    with Output(spark, output_dir).release() as release:
        _write_report(release, report)
    return report


def threshold_raise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the two threshold raises, and report which employees the first one updates."""
    is_eligible = SALARIES.matches(policy.RAISE_ABOVE_THRESHOLD)
    return _read_employees(spark, input_dir).select(
        "employee_id",
        "old_salary",
        SALARIES.adjusted(policy.RAISE_ABOVE_THRESHOLD).alias("new_salary"),
        when(is_eligible, "Salary updated by 500")
        .otherwise("Salary not updated")
        .alias("message"),
        SALARIES.adjusted(policy.RAISE_FROM_THRESHOLD).alias("variant_salary"),
    )


def raise_from_threshold(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise salaries at or above the threshold, and publish the updated `employees`."""
    updated = SALARIES.apply(
        scan_table(spark, input_dir, "employees"), policy.RAISE_FROM_THRESHOLD
    )
    return Output(spark, output_dir).publish(employees=updated).read("employees")


def tiered_raise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare every salary under the three-tier and the four-tier scale."""
    return _read_employees(spark, input_dir).select(
        "employee_id",
        "old_salary",
        SALARIES.adjusted(policy.THREE_TIER_RAISE).alias("three_tier_salary"),
        SALARIES.adjusted(policy.FOUR_TIER_RAISE).alias("four_tier_salary"),
    )


def department_bonus_and_raise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the two rules that depend only on the department: the bonus and the flat raise."""
    return _read_employees(spark, input_dir).select(
        "employee_id",
        "department_id",
        _bonus(),
        "old_salary",
        SALARIES.adjusted(policy.DEPARTMENT_RAISE).alias("new_salary"),
        when(~SALARIES.matches(policy.DEPARTMENT_RAISE), "No such record").alias(
            "message"
        ),
    )


def banded_raise(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise salaries by department and salary band, and publish the updated `employees`."""
    raises = _publish_raise(
        _read_employees(spark, input_dir), policy.BANDED_RAISE, output_dir
    )
    return raises.select("employee_id", "old_salary", "new_salary")


def commission_raise(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise salaries by the commission within department bands; publish the updated `employees`.

    An `in_band` employee with a null commission gets a null salary.
    """
    raises = _publish_raise(
        _read_employees(spark, input_dir), policy.COMMISSION_RAISE, output_dir
    )
    in_band = SALARIES.matches(policy.COMMISSION_RAISE).alias("in_band")
    return raises.select("employee_id", "old_salary", "new_salary", in_band)


def raise_cost_by_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the three-tier raise cost by department, and count new salaries above the cap."""
    new_salary = col("new_salary")
    costs = (
        _read_employees(spark, input_dir)
        .withColumn("new_salary", SALARIES.adjusted(policy.THREE_TIER_RAISE))
        .groupBy("department_id")
        .agg(
            count("*").alias("headcount"),
            sum_money(F.sum("salary")).alias("payroll"),
            sum_money(F.sum(new_salary) - F.sum("salary")).alias("raise_cost"),
            avg_money(new_salary).alias("avg_new_salary"),
            count_if(new_salary > policy.SALARY_CAP).alias("over_cap"),
        )
    )
    departments = scan_table(spark, input_dir, "departments")[
        "department_id", "department_name"
    ]
    return departments.join(costs, "department_id", "right")
