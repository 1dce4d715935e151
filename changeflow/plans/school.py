"""Jobs on the student and course collections, and bulk inserts of client documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from changeflow.functions.predicates import (
    all_of,
    any_of,
    equals,
    is_false_or_null,
    has_element,
    in_range,
    not_equal,
)
from changeflow.functions.times import timestamp_literal
from changeflow.operators import inserts, mutations
from changeflow.operators.documents import run_filters
from changeflow.operators.inserts import was_inserted
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.ordered_inserts import screen_ordered_inserts
from changeflow.operators.shapes import discover_fields
from changeflow.sources.documents import (
    EXTRA_FIELDS,
    OK,
    extract_document_id,
    extract_typed_fields,
    parse_documents,
    read_json_lines,
    read_lines,
    to_json_lines,
    with_parsed_json,
)
from changeflow.sources.output import Output
from changeflow.sources.schemas import mark_run_metadata, add_missing_fields
from changeflow.sources.scratch import materialize
from changeflow.sources.tables import SCHEMAS, scan_table

COLLECTIONS = ("students", "courses", "books")
UNKNOWN_COLLECTION = "unknown_collection"

_FLAT_STUDENT = ["_id", "name", "age", "scores.math", "scores.science"]


def _read_doc_inserts(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_table(spark, input_dir, "doc_inserts")


def _collection_bodies(requests: DataFrame, collection: str) -> DataFrame:
    return deduplicate_log(
        requests.filter(equals("collection_name", collection)), "body"
    )


def _validate_bodies(
    existing: DataFrame, bodies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bodies into valid new documents (`seq`, `document`) and rejected rows with a status.

    Bodies are validated against the existing collection's schema, including any added columns.
    """
    parsed = materialize(parse_documents(bodies, existing.schema))
    is_valid = equals("status", OK)
    is_new = was_inserted()
    candidates = parsed.filter(is_valid).withColumn("_id", col("document._id"))
    validated = inserts.screen_inserts(existing, candidates, ["_id"])
    rejected = union_by_name([parsed.filter(~is_valid), validated.filter(~is_new)])
    return validated.filter(is_new).select("seq", "document"), rejected.select(
        "seq", "status", "body"
    )


def edit_students(
    students: DataFrame, updated_name: str, deleted_name: str
) -> DataFrame:
    """Apply four updates and a delete to the students, each to the previous step's output."""
    matches_name = equals("name", updated_name)
    low_science_score = in_range("scores.science", below=80)
    students = mutations.update_one(students, matches_name, {"age": 25})
    students = mutations.update_where(students, all_of(), {"status": "active"})
    students = mutations.increment_one(
        students,
        matches_name & in_range("scores.math", at_least=75),
        {"scores.science": 5},
    )
    students = mutations.increment_where(
        students, low_science_score & in_range("age", above=22), {"scores.math": 5}
    )
    return mutations.delete_one(
        students, equals("name", deleted_name) & low_science_score
    )


def student_records_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    updated_name: str = "Quelmi",
    deleted_name: str = "Zorveth",
) -> DataFrame:
    """Insert the new student documents and apply `edit_students`.

    Publishes `students`, and writes invalid and duplicate bodies to `quarantine`. Returns the
    collection with its scores flattened.
    """
    existing = scan_table(spark, input_dir, "students")
    new_docs, rejected = _validate_bodies(
        existing, _collection_bodies(_read_doc_inserts(spark, input_dir), "students")
    )
    with Output(spark, output_dir).release() as release:
        release.replace("quarantine", rejected)
        students = union_by_name([existing, materialize(new_docs.select("document.*"))])
        release.replace("students", edit_students(students, updated_name, deleted_name))
    return release.read("students").select(*_FLAT_STUDENT, "status")


def course_records_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    student: int = 2,
    instructor: str = "Dr. Halvrek",
) -> DataFrame:
    """Insert the new course documents, then delete courses matching `student` or `instructor`.

    Publishes `courses`, and writes invalid and duplicate bodies to `quarantine`. Returns each
    course with the size of its enrollment array and an `inserted` flag.
    """
    existing = scan_table(spark, input_dir, "courses")
    new_docs, rejected = _validate_bodies(
        existing, _collection_bodies(_read_doc_inserts(spark, input_dir), "courses")
    )
    existing = mark_run_metadata(
        existing.withColumn("inserted", lit(False)), "inserted"
    )
    courses = union_by_name(
        [existing, new_docs.select("document.*", lit(True).alias("inserted"))]
    )
    should_delete = any_of(
        has_element("students_enrolled", student), equals("instructor", instructor)
    )
    remaining = mutations.delete_where(courses, should_delete)
    output = Output(spark, output_dir).publish(courses=remaining, quarantine=rejected)
    return output.read("courses").select(
        "_id",
        "course_name",
        "instructor",
        array_size("students_enrolled").cast("bigint").alias("enrolled"),
        "inserted",
    )


def load_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Parse student bodies into typed `documents`, and write invalid ones to `quarantine`.

    Reads the JSON Lines files in `path` if given, otherwise the insert log. Returns the `status`
    of every body, with the flattened fields of the valid ones.
    """
    schema = StructType.fromDDL(SCHEMAS["students"])
    if path is None:
        parsed = materialize(
            parse_documents(
                _collection_bodies(_read_doc_inserts(spark, input_dir), "students"),
                schema,
            )
        )
    else:
        parsed = materialize(read_json_lines(spark, path, schema))
    source_cols = parsed.drop("body", "status", "document").columns
    Output(spark, output_dir).publish(
        documents=parsed.filter(equals("status", OK)).select(
            *source_cols, "document.*"
        ),
        quarantine=parsed.filter(not_equal("status", OK)).select(
            *source_cols, "status", "body"
        ),
    )
    return parsed.select(
        *source_cols, "status", *(f"document.{field}" for field in _FLAT_STUDENT)
    )


def import_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    path: str,
    collection: str = "students",
) -> DataFrame:
    """Import the JSON Lines files in `path` into a collection, in file name and line order.

    Publishes the updated collection, the new ids in `added`, and the invalid and duplicate lines
    in `quarantine`. Fields outside the schema are preserved in the `further_fields` column.
    Returns the collection, with the `file_name` and `line_no` of the new documents.
    """
    extra_fields_schema = StructType().add(EXTRA_FIELDS, "string")
    existing = add_missing_fields(
        scan_table(spark, input_dir, collection), extra_fields_schema
    )
    lines = read_lines(spark, path).select(
        struct("file_name", "line_no").alias("seq"), "body"
    )
    new_docs, rejected = _validate_bodies(existing, lines)
    output = Output(spark, output_dir).publish(
        **{collection: union_by_name([existing, new_docs.select("document.*")])},
        added=new_docs.select("document._id", "seq.*"),
        quarantine=rejected.select("seq.*", "status", "body"),
    )
    return output.read("added").join(output.read(collection), "_id", "right")


def discover_document_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every field in the incoming documents, including nested ones, by collection and type."""
    return discover_fields(
        _read_doc_inserts(spark, input_dir).dropDuplicates(["seq"]), ["collection_name"]
    )


def load_collections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: str | None = None,
) -> DataFrame:
    """Load valid documents with new ids into all collections.

    If `before` is set, only requests earlier than that timestamp are processed. Publishes the
    updated `students`, `courses` and `books` (usable as input to a later load or job), rejected
    bodies with their reason in `quarantine`, and the new ids in `added`. Returns `added`.
    """
    requests = _read_doc_inserts(spark, input_dir)
    if before is not None:
        requests = requests.filter(col("ts") < timestamp_literal(before))
    unroutable = requests.filter(
        is_false_or_null(col("collection_name").isin(*COLLECTIONS))
    )
    unknown_status = lit(UNKNOWN_COLLECTION).alias("status")
    added = []
    quarantine = [
        deduplicate_log(unroutable, "collection_name", unknown_status, "body")
    ]
    with Output(spark, output_dir).release() as release:
        for name in COLLECTIONS:
            existing, collection = scan_table(spark, input_dir, name), lit(name)
            new_docs, rejected = _validate_bodies(
                existing, _collection_bodies(requests, name)
            )
            release.replace(
                name, union_by_name([existing, new_docs.select("document.*")])
            )
            added.append(
                new_docs.select(
                    collection.alias("collection_name"), "document._id", "seq"
                )
            )
            quarantine.append(rejected.withColumn("collection_name", collection))
        release.replace("added", union_by_name(added))
        release.replace("quarantine", union_by_name(quarantine))
    return release.read("added")


def collection_load_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cut: str = "2025-03-22",
) -> DataFrame:
    """Run `load_collections` up to the cutoff `cut`, then again on its output with the full log.

    The loads publish to `load_1` and `load_2` under the output directory. Returns the final
    documents, each with the `load_no` and `source_seq` that added it.
    """
    base_dir = Output(spark, output_dir).path
    first_dir = f"{base_dir}/load_1"
    second_dir = f"{base_dir}/load_2"
    loads = [
        load_collections(spark, input_dir, first_dir, before=cut),
        load_collections(spark, f"{first_dir},{input_dir}", second_dir),
    ]
    added = union_by_name(
        load.withColumn("load_no", lit(n)) for n, load in enumerate(loads, 1)
    )
    output = Output(spark, second_dir)
    schema_cols = {
        name: StructType.fromDDL(SCHEMAS[name]).names for name in COLLECTIONS
    }
    documents = union_by_name(
        output.read(name).select(*columns, lit(name).alias("collection_name"))
        for name, columns in schema_cols.items()
    )
    return documents.join(added, ["collection_name", "_id"], "left").select(
        "collection_name",
        "_id",
        "load_no",
        col("seq").alias("source_seq"),
        *_FLAT_STUDENT[1:],
        "course_name",
        "instructor",
        array_size("students_enrolled").cast("bigint").alias("enrolled"),
        *schema_cols["books"][1:],
    )


def export_courses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the courses as JSON Lines in `courses_json`, and check that they round-trip.

    Returns each exported course's parse `status`, and whether it is `identical` to the original.
    """
    courses = scan_table(spark, input_dir, "courses")
    with Output(spark, output_dir).release() as release:
        release.replace("courses_json", to_json_lines(courses), file_format="text")
    loaded = parse_documents(release.read("courses_json"), courses.schema, body="value")
    return (
        courses.select(
            "_id", struct(*loaded.select("document.*").columns).alias("stored")
        )
        .join(loaded.select("document._id", "status", "document"), "_id", "full")
        .select(
            "_id",
            "status",
            col("stored").eqNullSafe(col("document")).alias("identical"),
        )
    )


def _bulk_insert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    screen: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Validate the requests by id only, then insert or quarantine each body based on its status."""
    collection = col("collection_name")
    document = col("document")
    tables = {name: scan_table(spark, input_dir, name) for name in COLLECTIONS}
    existing_keys = union_by_name(
        table.select(lit(name).alias("collection_name"), "_id")
        for name, table in tables.items()
    )
    requests = _read_doc_inserts(spark, input_dir).drop("ts")
    doc_id = when(collection.isin(*COLLECTIONS), extract_document_id(document)).alias(
        "_id"
    )
    ids = materialize(
        deduplicate_log(
            with_parsed_json(requests, name="document"), "batch_id", collection, doc_id
        )
    )

    with Output(spark, output_dir).release() as release:
        release.replace("requests", screen(existing_keys, ids, existing_keys.columns))
        statuses = release.read("requests").select("seq", "_id", "status")
        # The deduplication and the status join share a single shuffle on `seq`.
        bodies = materialize(requests.dropDuplicates(["seq"]).join(statuses, "seq"))
        for name, table in tables.items():
            new_docs = bodies.filter(was_inserted() & (collection == name))
            typed = with_parsed_json(new_docs, name="document").select(
                extract_typed_fields(document, table.schema)
            )
            release.replace(name, table.unionByName(typed))
            release.replace(f"new_{name}", new_docs.select("seq", "_id", "body"))
        release.replace("quarantine", bodies.filter(~was_inserted()))
    return release.read("requests")


def insert_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert client documents into all collections, rejecting only those without a new integer id.

    Publishes every request's status as `requests`, the inserted bodies as `new_students`,
    `new_courses` and `new_books`, and the rest as `quarantine`. The updated `students`, `courses`
    and `books` include the inserted documents, omitting values with a type mismatch. Returns
    `requests`.
    """
    return _bulk_insert(spark, input_dir, output_dir, inserts.screen_inserts)


def insert_ordered_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert as `insert_documents` does, but skip the rest of a batch after its first failure."""
    return _bulk_insert(spark, input_dir, output_dir, screen_ordered_inserts)


def split_view_insert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each course through the teaching view, as one `trainer` row and one `subject` row.

    Returns the rows of both published tables.
    """
    targets = {
        "trainer": {"source_id": "_id", "full_name": "instructor"},
        "subject": {"source_id": "_id", "subject_name": "course_name"},
    }
    tables = inserts.split_view_insert(scan_table(spark, input_dir, "courses"), targets)
    output = Output(spark, output_dir).publish(**tables)
    return union_by_name(
        output.read(name)
        .select(lit(name), "*")
        .toDF("target_table", "source_id", "stored_value")
        for name in targets
    )


def find_by_name(
    spark: SparkSession, input_dir: str, *, name: str = "Tavrin"
) -> DataFrame:
    """Find students by name, flagging the match that a single-document query would return."""
    students = scan_table(spark, input_dir, "students")
    matches_name = equals("name", name)
    is_first = mutations.first_match(students, matches_name)
    return students.filter(matches_name).select(
        *_FLAT_STUDENT, is_first.alias("is_first")
    )


def comparison_filters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the range, not-equal and nested-field filters to the students in one scan."""
    filters = {
        "age_gt_20": in_range("age", above=20),
        "age_gte_20": in_range("age", at_least=20),
        "age_lt_22": in_range("age", below=22),
        "age_lte_22": in_range("age", up_to=22),
        "age_ne_20": not_equal("age", 20),
        "math_gte_80": in_range("scores.math", at_least=80),
    }
    matches = run_filters(scan_table(spark, input_dir, "students"), filters)
    return matches.select("filter_name", "_id", "age", "scores.math")


def logical_filters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the AND, OR and nested AND/OR filters to the students in one scan."""
    filters = {
        "all_of": all_of(
            in_range("scores.math", at_least=80), in_range("scores.science", below=90)
        ),
        "any_of": any_of(
            in_range("age", below=23), in_range("scores.math", at_least=85)
        ),
        "nested": all_of(
            in_range("scores.science", at_least=80),
            any_of(in_range("scores.math", below=75), in_range("age", above=22)),
        ),
    }
    matches = run_filters(scan_table(spark, input_dir, "students"), filters)
    return matches.select("filter_name", "_id", "age", "scores.math", "scores.science")


def courses_with_student(
    spark: SparkSession,
    input_dir: str,
    *,
    student: int = 3,
    instructor: str = "Dr. Omsquith",
) -> DataFrame:
    """Find a student's courses, flagging the first one taught by `instructor`."""
    is_enrolled = has_element("students_enrolled", student)
    courses = scan_table(spark, input_dir, "courses").filter(is_enrolled)
    is_first = mutations.first_match(courses, equals("instructor", instructor))
    return courses.select(
        "_id", "course_name", "instructor", is_first.alias("is_first_taught")
    )


def _enrolments(courses: DataFrame) -> DataFrame:
    """Explode `students_enrolled` into one row per course and distinct non-null student id."""
    student_ids = array_distinct(array_compact("students_enrolled"))
    return courses.select(
        col("_id").alias("course_id"),
        "instructor",
        explode(student_ids).alias("student_id"),
    )


def course_score_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average student scores per course, and count the enrolled ids with no matching student."""
    courses, students = (
        scan_table(spark, input_dir, name) for name in ("courses", "students")
    )
    summary = (
        _enrolments(courses)
        .join(students, col("student_id") == col("_id"), "left")
        .groupBy("course_id")
        .agg(
            count("_id").alias("enrolled"),
            count_if(isnull("_id")).alias("unknown_ids"),
            avg("scores.math").alias("avg_math"),
            avg("scores.science").alias("avg_science"),
        )
    )
    all_courses = courses.select(col("_id").alias("course_id"))
    return all_courses.join(summary, "course_id", "left").fillna(
        0, ["enrolled", "unknown_ids"]
    )


def student_enrolments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each student's course count, distinct instructor count and lowest course id."""
    summary = (
        _enrolments(scan_table(spark, input_dir, "courses"))
        .groupBy("student_id")
        .agg(
            count("*").alias("course_count"),
            count_distinct("instructor").alias("instructor_count"),
            F.min("course_id").alias("first_course_id"),
        )
    )
    all_students = scan_table(spark, input_dir, "students").select(
        col("_id").alias("student_id")
    )
    count_cols = ["course_count", "instructor_count"]
    return all_students.join(summary, "student_id", "left").fillna(0, count_cols)
