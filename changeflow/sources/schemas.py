"""Schema evolution and column metadata.

Declared widths and run markers are stored as column metadata. It propagates through Spark's query
plans and is persisted with the table, so jobs preserve it without handling it explicitly.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, raise_error, when
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

_WIDTH, _REMARK = "width", "remark"


def declare_column(name: str, data_type: DataType) -> StructField:
    """Build a `StructField`. A `VarcharType` becomes a string with its width in the metadata."""
    if isinstance(data_type, VarcharType):
        return StructField(name, StringType(), metadata={_WIDTH: data_type.length})
    return StructField(name, data_type)


def widths(schema: StructType) -> dict[str, int]:
    """Return the width, in code points, of each string column that declares one."""
    return {
        field.name: field.metadata[_WIDTH]
        for field in schema
        if _WIDTH in field.metadata
    }


def enforce_column_widths(df: DataFrame, schema: StructType) -> DataFrame:
    """Add checks that fail the query if a string exceeds its column's width in `schema`."""
    for column, width in widths(schema).items():
        length_error = raise_error(f"{column} holds at most {width} characters.")
        validated = when(length(column) > width, length_error).otherwise(col(column))
        df = df.withColumn(
            column, validated.alias(column, metadata=schema[column].metadata)
        )
    return df


def mark_run_metadata(df: DataFrame, *columns: str) -> DataFrame:
    """Mark columns that describe how a run processed a row, so downstream jobs ignore them."""
    for column in columns:
        df = df.withMetadata(column, {_REMARK: True})
    return df


def drop_run_metadata(df: DataFrame) -> DataFrame:
    return df.drop(*(field.name for field in df.schema if _REMARK in field.metadata))


def merge_schemas(left: StructType, right: StructType) -> StructType:
    """Merge schemas recursively, keeping the types in `left` and appending new `right` fields."""
    fields = {field.name: field for field in left}
    for right_field in right:
        field = fields.setdefault(right_field.name, right_field)
        data_type = field.dataType
        if isinstance(data_type, StructType) and isinstance(
            right_field.dataType, StructType
        ):
            data_type = merge_schemas(data_type, right_field.dataType)
        metadata = right_field.metadata | field.metadata
        fields[right_field.name] = StructField(
            right_field.name, data_type, metadata=metadata
        )
    return StructType(list(fields.values())).toNullable()


def add_missing_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns and nested fields of `schema` that are missing from `df`, as nulls."""
    return df.to(merge_schemas(df.schema, schema))


def field_types(schema: StructType) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and type name of every column and nested field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield field.name, "struct"
            yield from (
                (f"{field.name}.{p}", dtype) for p, dtype in field_types(field.dataType)
            )
        else:
            yield field.name, field.dataType.simpleString()
