"""Validate rows against a schema's data types and length limits.

Schemas are DDL strings such as `username varchar(30), bonus bigint`. Lengths count Unicode code
points. Null is valid in every column, and strings are never trimmed or truncated to fit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, length, lit, nullif, when
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    VarcharType,
)


class ConformanceResult(NamedTuple):
    """The valid and invalid rows from schema validation."""

    fitting: DataFrame
    unfit: DataFrame


def check_rows(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Add `too_long` and `wrong_type`, which list the invalid columns, and an `accepted` flag."""
    too_long, wrong_type = [], []
    converted = _cast_columns(df, schema_ddl)
    for field in StructType.fromDDL(schema_ddl):
        value = col(field.name)
        if isinstance(field.dataType, VarcharType):
            too_long.append(when(length(value) > field.dataType.length, field.name))
        else:
            cast_failed = value.isNotNull() & converted[field.name].isNull()
            wrong_type.append(when(cast_failed, field.name))
    checked_df = df.withColumns(
        {"too_long": _join_names(too_long), "wrong_type": _join_names(wrong_type)}
    )
    return checked_df.withColumn("accepted", isnull("too_long") & isnull("wrong_type"))


def conform_rows(df: DataFrame, schema_ddl: str) -> ConformanceResult:
    """Return valid rows cast to the schema, and invalid rows unchanged with their errors."""
    checked_df = check_rows(df, schema_ddl)
    valid_df = checked_df.filter("accepted").withColumns(_cast_columns(df, schema_ddl))
    invalid_df = checked_df.filter(~col("accepted")).drop("accepted")
    return ConformanceResult(valid_df.select(*df.columns), invalid_df)


def _cast_columns(df: DataFrame, schema_ddl: str) -> dict[str, Column]:
    """Cast each schema column to its declared type, yielding null where the cast fails."""
    columns = {}
    for field in StructType.fromDDL(schema_ddl):
        value = col(field.name)
        source_type = df.schema[field.name].dataType
        target_type = field.dataType
        if isinstance(target_type, VarcharType):
            target_type = StringType()
        elif isinstance(target_type, IntegralType) and isinstance(
            source_type, FractionalType
        ):
            value = F.round(value)
        columns[field.name] = value.try_cast(target_type)
    return columns


def _join_names(names: list[Column]) -> Column:
    return nullif(concat_ws(",", *names), lit(""))
