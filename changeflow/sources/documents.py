"""Load JSON documents into typed, nested rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    map_zip_with,
    monotonically_increasing_id,
    parse_json,
    replace,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, LongType, StructType

from changeflow.functions.strict_json import (
    cast_variant,
    try_cast_variant,
    matches_type,
    is_object,
    member,
    object_fields,
    parse_strict,
    extract_unknown_fields,
)
from changeflow.sources.scratch import materialize

OK = "ok"
MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_TYPE = "bad_type"

# Optional column that stores fields not declared in the collection's schema as one JSON object.
EXTRA_FIELDS = "further_fields"


def extract_document_id(document: Column) -> Column:
    """Return a parsed document's `_id`, or null if it is not a 64-bit integer."""
    return try_cast_variant(member(document, "_id"), LongType())


def extract_typed_fields(document: Column, schema: StructType) -> list[Column]:
    """Extract the schema's columns from a parsed document, using null for type mismatches."""
    declared_schema = _get_declared_schema(schema)
    columns = {
        f.name: try_cast_variant(member(document, f.name), f.dataType)
        for f in declared_schema
    }
    columns[EXTRA_FIELDS] = to_json(extract_unknown_fields(document, declared_schema))
    return [columns[name].alias(name) for name in schema.names]


def parse_documents(df: DataFrame, schema: StructType, body: str = "body") -> DataFrame:
    """Parse the JSON column `body` against `schema`, adding `status` and `document` columns.

    The status is the first match among `malformed` (not a strict JSON object), `bad_id` (no
    integer `_id`), `bad_type` (type mismatch in a declared field) and `ok`. `document` is null
    unless the status is `ok`. No rows are dropped.
    """
    parsed = col("_parsed")
    declared_schema = _get_declared_schema(schema)
    status = (
        when(~is_object(parsed), MALFORMED)
        .when(extract_document_id(parsed).isNull(), BAD_ID)
        .when(~matches_type(parsed, declared_schema), BAD_TYPE)
        .otherwise(OK)
    )
    document = cast_variant(parsed, declared_schema)
    if EXTRA_FIELDS in schema.names:
        document = document.withField(
            EXTRA_FIELDS, to_json(extract_unknown_fields(parsed, declared_schema))
        )
    validated = with_parsed_json(df, body).withColumn("status", status)
    document = when(col("status") == OK, document).alias("document")
    return validated.select(*df.columns, "status", document)


def get_extra_field(path: str, data_type: DataType) -> Column:
    """Return a stored document's extra field by dotted path, or null on a type mismatch."""
    return try_cast_variant(
        reduce(member, path.split("."), try_parse_json(EXTRA_FIELDS)), data_type
    )


def with_parsed_json(
    df: DataFrame, body: str = "body", name: str = "_parsed"
) -> DataFrame:
    """Add the parsed body as a variant column, null where it is not strict JSON.

    Exploding a single-element array blocks Catalyst's predicate pushdown, so each body is parsed
    once instead of once for every filter on its fields.
    """
    return df.withColumn(name, explode(array(parse_strict(col(body)))))


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document to one JSON line in the `value` column, omitting null columns."""
    declared_schema = _get_declared_schema(documents.schema)
    line = to_json(struct(*declared_schema.names), {"ignoreNullFields": "true"})
    if EXTRA_FIELDS in documents.columns:
        merged = _merge_extra_fields(
            parse_json(line), try_parse_json(EXTRA_FIELDS), declared_schema
        )
        line = when(isnull(EXTRA_FIELDS), line).otherwise(to_json(merged))
    return documents.select(line.alias("value"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's text files as rows of `file_name`, 1-based `line_no` and `body`.

    Large files are split into blocks and read in parallel. Lines are numbered within each block,
    then offset by the line counts of the preceding blocks.
    """
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = spark.read.text(path, lineSep="\n").select(
        file_name.alias("file_name"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("body"),
    )
    lines = materialize(lines)
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = materialize(
        block_stats.select("block", (last_line_no - col("last")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(offsets, "block").select("file_name", line_no, "body")


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files with `read_lines` and parse them with `parse_documents`."""
    return parse_documents(read_lines(spark, path), schema)


def _get_declared_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != EXTRA_FIELDS])


def _merge_extra_fields(declared: Column, extra: Column, schema: StructType) -> Column:
    """Recursively merge declared and extra fields (the inverse of `extract_unknown_fields`)."""

    def merge_values(
        name: Column, declared_value: Column, extra_value: Column
    ) -> Column:
        nested_merges = (
            when(
                name == field.name,
                _merge_extra_fields(declared_value, extra_value, field.dataType),
            )
            for field in schema
            if isinstance(field.dataType, StructType)
        )
        return coalesce(*nested_merges, declared_value, extra_value)

    return to_variant_object(
        map_zip_with(object_fields(declared), object_fields(extra), merge_values)
    )
