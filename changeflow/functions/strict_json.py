"""Strict JSON parsing and type validation using Spark's variant type.

`from_json` is too permissive for client input: it accepts single quotes, ignores trailing content
after the first value and coerces any value to a string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    schema_of_variant,
    size,
    substring_index,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from changeflow.functions.predicates import all_of

# Variant types accepted for each Spark scalar type, as reported by `schema_of_variant`.
_ACCEPTED_KINDS = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
}
_NULL_KIND = "VOID"
_JSON_TYPES = {
    _NULL_KIND: "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
}

# Maximum nesting depth that Spark's JSON parser accepts.
MAX_DEPTH = 1_000


def parse_strict(text: Column) -> Column:
    """Parse text as a variant; return null unless it is one JSON value with no duplicate keys.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array with its own hash appended as a sentinel. The text was fully consumed only if the
    sentinel is parsed as the second element.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed = try_parse_json(wrapped)
    is_fully_parsed = try_variant_get(parsed, "$[1]", "bigint") == sentinel
    return when(is_fully_parsed, try_variant_get(parsed, "$[0]", "variant"))


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def member(value: Column, name: str) -> Column:
    """Get an object field by exact name, or null if it is absent or the value is not an object."""
    return try_variant_get(value, f'$["{name}"]', "variant")


def object_fields(value: Column) -> Column:
    """Convert a JSON object to a map of field names to variants; return null for other types."""
    return try_variant_get(value, "$", "map<string, variant>")


def array_elements(value: Column) -> Column:
    """Convert a JSON array to an array of variants; return null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name. An `integer` fits in 64 bits and has no fraction or exponent."""
    type_names = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    container_type = when(is_object(value), "object").when(
        array_elements(value).isNotNull(), "array"
    )
    return container_type.otherwise(type_names[_variant_kind(value)])


def extract_unknown_fields(value: Column, schema: StructType) -> Column:
    """Recursively extract fields not declared in `schema`; return null if there are none."""
    unknown_fields = map_filter(
        object_fields(value), lambda name, _: ~name.isin(schema.names)
    )
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested = extract_unknown_fields(member(value, field.name), field.dataType)
            unknown_fields = map_concat(
                unknown_fields, create_map(lit(field.name), nested)
            )
    unknown_fields = map_filter(
        unknown_fields, lambda _, field_value: field_value.isNotNull()
    )
    return when(size(unknown_fields) > 0, to_variant_object(unknown_fields))


def matches_type(value: Column, data_type: DataType) -> Column:
    """Recursively check a variant against `data_type`. Nulls, missing and unknown fields pass."""
    is_null = value.isNull() | is_variant_null(value)
    if isinstance(data_type, StructType):
        field_checks = (
            matches_type(member(value, field.name), field.dataType)
            for field in data_type
        )
        return when(is_object(value), all_of(*field_checks)).otherwise(is_null)
    if isinstance(data_type, ArrayType):
        all_match = forall(
            array_elements(value),
            lambda item: matches_type(item, data_type.elementType),
        )
        return coalesce(all_match, is_null)
    if accepted_kinds := _ACCEPTED_KINDS.get(data_type.simpleString()):
        return coalesce(_variant_kind(value), lit(_NULL_KIND)).isin(
            _NULL_KIND, *accepted_kinds
        )
    # For types with no JSON equivalent, such as dates, accept any value that Spark can cast.
    return is_null | cast_variant(value, data_type).isNotNull()


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`. Intended for values already validated by `matches_type`."""
    return try_variant_get(value, "$", data_type.simpleString())


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, returning null on a type mismatch."""
    return when(matches_type(value, data_type), cast_variant(value, data_type))


def _variant_kind(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1)
