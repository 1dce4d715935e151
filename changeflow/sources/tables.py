"""The input tables and their declared schemas.

The first column of a snapshot is its unique, non-null key. Logs start with `seq`, which defines
event order; rows may arrive late or more than once, and rows with the same `seq` are duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, substring_index, xxhash64
from pyspark.sql.types import StructType

from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Output, StoredTable
from changeflow.sources.schemas import field_types, merge_schemas, drop_run_metadata

_EMPLOYEE_FIELDS = """
    first_name string, last_name string, email string, hire_date timestamp_ntz, job_id string,
    salary decimal(18,2), commission_pct decimal(4,2), department_id bigint
"""

SNAPSHOTS = {
    "departments": "department_id bigint, department_name string",
    "employees": f"employee_id bigint, {_EMPLOYEE_FIELDS}",
    "accounts": "acc_id bigint, ledger_id bigint, balance decimal(18,2)",
    "students": "_id bigint, name string, age bigint, scores struct<math bigint, science bigint>",
    "courses": "_id bigint, course_name string, instructor string, students_enrolled array<bigint>",
    "books": """
        _id bigint, title string, author string, genre string, publication_year bigint,
        isbn string, rating bigint
    """,
}

LOGS = {
    "new_hires": """
        seq bigint, ts timestamp_ntz, employee_id bigint, first_name string, last_name string,
        salary decimal(18,2), department_id bigint, department_name string
    """,
    "employee_changes": f"""
        seq bigint, stmt_id bigint, ts timestamp_ntz, actor string, op string,
        old_id bigint, new_id bigint,
        old_row struct<{_EMPLOYEE_FIELDS}>, new_row struct<{_EMPLOYEE_FIELDS}>
    """,
    "ops_log": """
        seq bigint, ts timestamp_ntz, actor string, event string, obj_owner string,
        obj_type string, obj_name string, error_code int, received_at timestamp_ntz
    """,
    "txn_log": """
        seq bigint, session_id bigint, ts timestamp_ntz, actor string, kind string,
        savepoint_name string, op string, emp_id bigint, emp_name string, salary decimal(18,2)
    """,
    "transfers": """
        seq bigint, ts timestamp_ntz, ledger_id bigint, src_acc bigint, dst_acc bigint,
        amount decimal(18,2)
    """,
    "doc_inserts": """
        seq bigint, batch_id bigint, ts timestamp_ntz, collection_name string, body string
    """,
}

SCHEMAS = SNAPSHOTS | LOGS


def table_path(input_dir: str, name: str) -> str:
    """Return a table's path in the input folder: a Parquet file or a folder of Parquet files."""
    return f"{str(input_dir).rpartition(',')[2]}/{name}.parquet"


def find_upstream_output(
    spark: SparkSession, input_dir: str, name: str
) -> Output | None:
    """Return the first upstream output listed in `input_dir` that contains the table, if any."""
    for folder in str(input_dir).split(",")[:-1]:
        upstream = Output(spark, folder)
        if not upstream.version:
            raise FileNotFoundError(f"Nothing has been published in {folder}.")
        if name in upstream:
            return upstream
    return None


def scan_table(
    spark: SparkSession, input_dir: str, name: str, key_set: KeySet | None = None
) -> DataFrame:
    """Read an input table, optionally filtered to the keys in `key_set`.

    The input folder is read with the declared schemas to avoid schema inference. To read from
    upstream jobs, list their outputs before it in `input_dir`, separated by commas. A table from an
    upstream output also includes any columns and fields that were added to it.
    """
    if upstream := find_upstream_output(spark, input_dir, name):
        return cast_to_declared_schema(upstream.read(name, key_set), name)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))
    return key_set.select(df) if key_set else df


def cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast a published table to its declared schema, keeping any added columns at the end."""
    df = drop_run_metadata(df)
    declared = StructType.fromDDL(SCHEMAS[name])
    if missing := dict(field_types(declared)).keys() - dict(field_types(df.schema)):
        raise ValueError(
            f"The published table {name} lacks {', '.join(sorted(missing))}."
        )
    return df.to(merge_schemas(declared, df.schema))


def added_columns(df: DataFrame, name: str) -> list[str]:
    """Return the columns of `df` that are not in the table's declared schema."""
    declared = StructType.fromDDL(SCHEMAS[name]).names
    return [column for column in df.columns if column not in declared]


def get_published_fingerprint(table: StoredTable) -> str:
    """Return the table's last folder as a fingerprint, since every write adds a unique one."""
    return table.folders[-1]


def get_table_fingerprint(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever a table's files do, without opening them."""
    if upstream := find_upstream_output(spark, input_dir, name):
        return get_published_fingerprint(upstream.tables[name])
    files = spark.read.format("binaryFile").load(table_path(input_dir, name))
    file_metadata = substring_index("path", "/", -1), "length", "modificationTime"
    return str(files.agg(bit_xor(xxhash64(*file_metadata))).first()[0])
