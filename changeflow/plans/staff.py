"""Jobs on the employees and departments tables: new-hire inserts, modifications and lookups."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit, to_date, when
from pyspark.sql.types import VarcharType

from changeflow.functions.predicates import holds
from changeflow.functions.text import email_handle
from changeflow.operators import inserts, joins, mutations, routines
from changeflow.operators.conformance import check_rows
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.transactions import is_kind
from changeflow.plans import policy
from changeflow.plans.changes import apply_changes
from changeflow.plans.salaries import raise_from_threshold
from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Output
from changeflow.sources.schemas import (
    mark_run_metadata,
    declare_column,
    add_missing_fields,
    widths,
)
from changeflow.sources.scratch import materialize
from changeflow.sources.tables import scan_table

KEY = "employee_id"

HIRE_OUTCOMES = {inserts.INVALID: "null_id", inserts.DUPLICATE: "duplicate_id"}


def _read_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_table(spark, input_dir, "employees")


def _read_new_hires(spark: SparkSession, input_dir: str) -> DataFrame:
    return deduplicate_log(scan_table(spark, input_dir, "new_hires"))


def _hire_defaults() -> dict[str, Column]:
    return {"hire_date": col("ts"), "job_id": lit(policy.HIRE_JOB)}


def hire_intake_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new hires through the view that joins employees and departments.

    Each hire needs an unused id. An unknown department is created by the first accepted hire that
    references it. The email handle, hire date and job are derived. Publishes the updated
    `employees` and `departments` along with `quarantine`, and returns each request's `outcome`.
    """
    employees = _read_employees(spark, input_dir)
    departments = scan_table(spark, input_dir, "departments")
    validated = inserts.screen_inserts(
        employees, _read_new_hires(spark, input_dir), [KEY]
    )
    requests = materialize(validated.replace(HIRE_OUTCOMES, subset="status"))
    is_inserted = inserts.was_inserted()
    derived = {
        "email": email_handle(col("first_name"), col("last_name")),
        **_hire_defaults(),
    }
    employees, departments = inserts.insert_through_join(
        employees, departments, requests.filter(is_inserted), "department_id", derived
    )
    output = Output(spark, output_dir).publish(
        employees=employees,
        departments=mark_run_metadata(departments, "created_seq"),
        quarantine=requests.filter(~is_inserted),
    )

    departments = output.read("departments")[
        "department_id", "department_name", "created_seq"
    ]
    enriched = requests.drop("department_name").join(
        departments, "department_id", "left"
    )
    inserted_values = {**derived, "department_name": col("department_name")}
    return enriched.select(
        "seq",
        col("status").alias("outcome"),
        KEY,
        "salary",
        "department_id",
        holds(col("created_seq") == col("seq")).alias("created_department"),
        *(
            when(is_inserted, value).alias(name)
            for name, value in inserted_values.items()
        ),
    )


def numbered_insert_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    safe_ids: bool = False,
) -> DataFrame:
    """Append all hires with sequential new ids and publish the updated `employees`.

    Ids start after the row count, or after the maximum id if `safe_ids` is set. Returns both ids
    for every request, and whether the count-based one `collides` with an existing id.
    """
    employees = _read_employees(spark, input_dir)
    hires_with_ids = inserts.assign_request_ids(
        employees, _read_new_hires(spark, input_dir), KEY
    )
    new_rows = hires_with_ids.withColumn(KEY, col("safe_id" if safe_ids else "new_id"))
    output = Output(spark, output_dir).publish(
        employees=inserts.append_rows(employees, new_rows),
        assigned_ids=hires_with_ids.select(
            "seq", "new_id", "collides", "safe_id", "last_name"
        ),
    )
    return output.read("assigned_ids")


def append_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all hires to a published copy of `employees` without validation.

    Missing columns are filled in. `source_seq` identifies the request each row came from.
    """
    existing = _read_employees(spark, input_dir).withColumn(
        "source_seq", lit(None).cast("bigint")
    )
    defaults = {**_hire_defaults(), "source_seq": col("seq")}
    with Output(spark, output_dir).release() as release:
        release.replace("employees", mark_run_metadata(existing, "source_seq"))
        release.append(
            "employees",
            inserts.align_to_schema(
                _read_new_hires(spark, input_dir), existing.schema, defaults
            ),
        )
    return release.read("employees")


def load_employees(df: DataFrame, table_dir: str) -> DataFrame:
    """Append rows to the `employees` table in `table_dir`, enforcing its declared column widths.

    Rows that exceed a width go to `quarantine` unchanged, with the offending columns in `too_long`,
    unless an earlier load already quarantined them. Returns all input rows with `too_long` and an
    `accepted` flag.
    """
    output = Output(df.sparkSession, table_dir)
    schema = output.read("employees").schema
    widths = output.tables["employees"].widths
    varchar_fields = [
        f"{name} varchar({widths[name]})" for name in df.columns if name in widths
    ]
    validated = materialize(check_rows(df, f"struct<{', '.join(varchar_fields)}>"))
    with output.release() as release:
        release.append(
            "employees", inserts.align_to_schema(validated.filter("accepted"), schema)
        )
        rejected = validated.filter(~col("accepted")).select(*df.columns, "too_long")
        if "quarantine" in output:
            quarantined = add_missing_fields(output.read("quarantine"), rejected.schema)
            rejected = rejected.to(quarantined.schema).exceptAll(quarantined)
        release.append("quarantine", rejected, widen=True)
    return validated


def _publish_with_added_column(
    spark: SparkSession, input_dir: str, output_dir: str | None, width: int
) -> str:
    """Publish `employees`, add the `test_col` column, and return the output directory."""
    output = Output(spark, output_dir).publish(
        employees=_read_employees(spark, input_dir)
    )
    with output.release() as release:
        release.add_column("employees", "test_col", VarcharType(width))
    return output.path


def add_column(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `employees`, add a varchar column without rewriting the data, and append the hires.

    `test_col` is null for existing rows and holds the request date for appended rows.
    """
    table_dir = _publish_with_added_column(spark, input_dir, output_dir, width=10)
    hires = _read_new_hires(spark, input_dir).withColumn(
        "test_col", to_date("ts").cast("string")
    )
    load_employees(hires, table_dir)
    return (
        Output(spark, table_dir)
        .read("employees")
        .select(KEY, "last_name", "salary", "test_col")
    )


def enforce_stored_width(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    width: int = 10,
) -> DataFrame:
    """Declare a column width on the published `employees`, and enforce it in a later load.

    The load maps each hire's last name to `test_col` and reads the width from the table metadata.
    Returns whether each row was `appended` or `too_long` for that width.
    """
    table_dir = _publish_with_added_column(spark, input_dir, output_dir, width)
    hires = scan_table(spark, input_dir, "new_hires")
    candidates = deduplicate_log(hires, KEY, col("last_name").alias("test_col"))
    declared_width = Output(spark, table_dir).tables["employees"].widths["test_col"]
    status = when(col("accepted"), "appended").otherwise("too_long")
    return load_employees(candidates, table_dir).select(
        *candidates.columns,
        lit(declared_width).alias("declared_width"),
        status.alias("status"),
    )


def add_hire_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    width: int = 10,
) -> DataFrame:
    """Publish `employees` with the hire date in `test_col`, a varchar column of the given width."""
    field = declare_column("test_col", VarcharType(width))
    hire_date = (
        to_date("hire_date").cast("string").alias(field.name, metadata=field.metadata)
    )
    employees = _read_employees(spark, input_dir).withColumn(field.name, hire_date)
    return Output(spark, output_dir).publish(employees=employees).read("employees")


def added_column_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a column, then apply the change feed and a raise, neither of which references it.

    The jobs publish to `run_1`, `run_2` and `run_3` under the output directory, each reading the
    previous job's output. Returns the final table with the column's preserved `declared_width`.
    """
    base_dir = Output(spark, output_dir).path
    source_dirs = input_dir
    for run_no, job in enumerate(
        [add_hire_day, apply_changes, raise_from_threshold], start=1
    ):
        employees = job(spark, source_dirs, f"{base_dir}/run_{run_no}")
        source_dirs = f"{base_dir}/run_{run_no},{input_dir}"
    return employees.withColumn(
        "declared_width", lit(widths(employees.schema)["test_col"])
    )


def cluster_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "employees",
    key: str | None = None,
) -> DataFrame:
    """Publish a table clustered by `key` (default: its first column) to speed up key lookups."""
    df = scan_table(spark, input_dir, table)
    output = Output(spark, output_dir)
    with output.release() as release:
        release.replace(table, df, by_key=key or df.columns[0])
    return output.read(table)


def insert_missing_departments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `departments`, adding each missing one from the first hire that references it."""
    departments = inserts.insert_missing_parents(
        scan_table(spark, input_dir, "departments"),
        scan_table(spark, input_dir, "new_hires"),
        "department_id",
    )
    output = Output(spark, output_dir).publish(
        departments=mark_run_metadata(departments, "created_seq")
    )
    return output.read("departments")


def update_where(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    department: int = 50,
    amount: int = 1_000,
) -> DataFrame:
    """Raise one department's salaries, record the `prior_salary`, and publish `employees`."""
    in_department = col("department_id") == department
    assignments = {"salary": col("salary") + amount, "prior_salary": col("salary")}
    updated = mutations.update_where(
        _read_employees(spark, input_dir), in_department, assignments
    )
    output = Output(spark, output_dir).publish(employees=updated)
    return output.read("employees").select(
        KEY, "department_id", *assignments, holds(in_department).alias("updated")
    )


def delete_where(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    salary_above: int = policy.SALARY_CAP,
) -> DataFrame:
    """Publish `employees` without rows whose salary exceeds the limit; null salaries are kept."""
    remaining = mutations.delete_where(
        _read_employees(spark, input_dir), col("salary") > salary_above
    )
    return Output(spark, output_dir).publish(employees=remaining).read("employees")


def join_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the employees that have a matching department, with the department name."""
    departments = scan_table(spark, input_dir, "departments")
    enriched = joins.join_lookup(
        _read_employees(spark, input_dir), departments, "department_id"
    )
    return enriched.select(KEY, "first_name", "last_name", "department_name")


def employee_by_id(
    spark: SparkSession,
    input_dir: str,
    *,
    ids: int | str | Iterable[int] = "100,101,105",
) -> DataFrame:
    """Look up employees by id, returning names, salary and department, or a not-found status.

    `ids` is a single id, an iterable or a comma-separated string. Returns one row per distinct id.
    """
    raw_ids = str(ids).split(",") if isinstance(ids, int | str) else ids
    keys = sorted({int(key) for key in raw_ids})
    keys_df = spark.range(1).select(explode(lit(keys).cast("array<bigint>")).alias(KEY))
    employees = _read_employees(spark, input_dir)
    is_requested = col(KEY).isin(keys)
    columns = ["first_name", "last_name", "salary"]
    lookup_results = joins.lookup_exact(
        employees.filter(is_requested), keys_df, KEY, columns
    )

    departments = scan_table(spark, input_dir, "departments")
    enriched = joins.join_lookup(
        employees, departments, "department_id", where=is_requested
    )
    status = when(isnull("department_id"), joins.NO_DATA_FOUND).otherwise(joins.FOUND)
    return lookup_results.join(enriched.drop(*columns), KEY, "left").select(
        KEY, "status", *columns, status.alias("department_status"), "department_name"
    )


def lookup_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the hires' last names in `employees`, reporting missing and ambiguous matches."""
    hires = scan_table(spark, input_dir, "new_hires")
    candidates = scan_table(
        spark, input_dir, "employees", KeySet.of(hires, "last_name")
    )
    return joins.lookup_exact(
        candidates, hires, "last_name", [KEY, "first_name", "salary"]
    )


def lookup_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the SQL function `employee_by_id` and call it for each DML record in `txn_log`."""
    columns = [KEY, "first_name", "salary"]
    routines.register_lookup(
        "employee_by_id", _read_employees(spark, input_dir), KEY, columns
    )
    changes = deduplicate_log(
        scan_table(spark, input_dir, "txn_log").filter(is_kind("DML")), "emp_id"
    )
    return spark.sql(
        """
        SELECT c.seq, c.emp_id,
               IF(e.employee_id IS NULL, 'no_data_found', 'ok') AS status,
               e.salary,
               IF(e.employee_id IS NULL, NULL, concat_ws('', 'Employee Name: ', e.first_name))
                   AS message
        FROM {changes} AS c LEFT JOIN LATERAL employee_by_id(c.emp_id) AS e
        """,
        changes=changes,
    )
