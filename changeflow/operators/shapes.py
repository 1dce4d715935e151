"""Schema discovery for schemaless JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    map_entries,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from changeflow.functions.strict_json import (
    MAX_DEPTH,
    array_elements,
    json_type,
    object_fields,
)
from changeflow.sources.documents import with_parsed_json

_TYPED_PATHS = "array<struct<path string, json_type string>>"


def discover_fields(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the JSON values in a log's `body` column by `path` and `json_type`, at any depth.

    In a path, `$` is the root, `.name` an object field and `[]` an array element. A body that is
    not strict JSON counts as one value of type `invalid`. Returns the number of `occurrences`, the
    number of `documents` containing them, and the minimum `seq` as `first_seq`. Each body is
    traversed within its row, so only partial aggregates are shuffled.
    """
    paths = sort_array(_typed_paths(col("document"), col("body")))
    paths_df = with_parsed_json(df, name="document").select(
        *by, "seq", paths.alias("found")
    )

    def flag_first_occurrence(value: Column, index: Column) -> Column:
        return value.withField("is_first", ~value.eqNullSafe(get("found", index - 1)))

    exploded_df = paths_df.select(
        *by, "seq", inline(transform("found", flag_first_occurrence))
    )
    return exploded_df.groupBy(*by, "path", "json_type").agg(
        count("*").alias("occurrences"),
        count_if("is_first").alias("documents"),
        F.min("seq").alias("first_seq"),
    )


def _typed_paths(document: Column, raw_json: Column) -> Column:
    """Collect the path and JSON type of every value with a breadth-first traversal.

    The number of opening brackets in `raw_json` is an upper bound on the nesting depth.
    """

    def visit_level(state: Column, _level: Column) -> Column:
        paths = concat(state["found"], transform(state["level"], _describe_node))
        next_state = _make_state(
            paths, flatten(transform(state["level"], _child_nodes))
        )
        return when(size(state["level"]) > 0, next_state).otherwise(state)

    bracket_count = length(raw_json) - length(
        replace(replace(raw_json, lit("{")), lit("["))
    )
    levels = sequence(lit(0), least(zeroifnull(bracket_count), lit(MAX_DEPTH)))
    initial_state = _make_state(
        array().cast(_TYPED_PATHS), array(_make_node(lit("$"), document))
    )
    return aggregate(levels, initial_state, visit_level)["found"]


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    field_nodes = transform(
        map_entries(object_fields(value)),
        lambda entry: _make_node(concat(path, lit("."), entry["key"]), entry["value"]),
    )
    element_nodes = transform(
        array_elements(value), lambda item: _make_node(concat(path, lit("[]")), item)
    )
    return coalesce(field_nodes, element_nodes, array())


def _describe_node(node: Column) -> Column:
    value_type = coalesce(json_type(node["value"]), lit("invalid"))
    return struct(node["path"].alias("path"), value_type.alias("json_type"))


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _make_state(paths: Column, level_nodes: Column) -> Column:
    return struct(paths.alias("found"), level_nodes.alias("level"))
