"""Test search, projections and mutations on a small collection with missing fields."""

import pytest
from pyspark.sql.functions import col, desc

from changeflow.functions.predicates import all_of, equals, in_range
from changeflow.operators import documents, mutations, search
from tests.support.datasets import assert_rows


@pytest.fixture
def students(table):
    return table(
        "_id bigint, name string, age bigint, scores struct<math bigint, science bigint>",
        [(3, "Bo", 21, (92, None)), (1, "Ana", 20, (85, 90)), (2, "Bo", None, None)],
    )


def test_update_evaluates_assignments_and_condition_on_original_row(students):
    swapped_df = mutations.update_where(
        students, in_range("age", above=20), {"age": col("_id"), "_id": col("age")}
    )
    assert_rows(swapped_df.select("_id", "age"), [(21, 3), (1, 20), (2, None)])


def test_increment_creates_missing_fields_and_parent_structs(students):
    updated_df = mutations.increment_where(
        students, equals("name", "Bo"), {"scores.science": -5}
    )
    assert_rows(
        updated_df.select("_id", "scores"),
        [(3, (92, -5)), (1, (85, 90)), (2, (None, -5))],
    )


def test_new_fields_are_null_in_unmatched_documents(students):
    increments = {"scores.art": 1, "home.rooms.count": 2}
    updated_df = mutations.increment_where(students, equals("name", "Ana"), increments)
    assert_rows(
        updated_df.select("_id", "scores", "home"),
        [(3, (92, None, None), None), (1, (85, 90, 1), ((2,),)), (2, None, None)],
    )


def test_update_rejects_assigning_both_field_and_parent(students):
    with pytest.raises(ValueError, match="scores"):
        mutations.update_where(students, all_of(), {"scores": None, "scores.math": 1})


def test_delete_keeps_rows_where_condition_is_null(students):
    assert_rows(
        mutations.delete_where(students, in_range("age", above=0)).select("_id"), [(2,)]
    )


def test_single_document_operations_use_first_match_in_sort_order(students):
    condition = equals("name", "Bo")
    assert_rows(mutations.find_one(students, condition).select("_id"), [(2,)])
    assert_rows(
        mutations.delete_one(students, condition, order=[desc("age")]).select("_id"),
        [(1,), (2,)],
    )
    assert_rows(
        mutations.update_one(students, equals("name", "Cy"), {"age": 1}), students
    )


@pytest.mark.parametrize(("return_new", "name"), [(True, "Cy"), (False, "Bo")])
def test_find_one_and_update_returns_document_when_filter_field_changes(
    students, return_new, name
):
    updated_df, document = mutations.find_one_and_update(
        students, equals("name", "Bo"), {"name": "Cy"}, return_new=return_new
    )
    assert_rows(updated_df.select("_id", "name"), [(1, "Ana"), (2, "Cy"), (3, "Bo")])
    assert_rows(document.select("_id", "name"), [(2, name)])


def test_projections_preserve_nested_structure(students):
    expected = [(3, (92,)), (1, (85,)), (2, None)]
    assert_rows(documents.project_include(students, ["scores.math"]), expected)
    assert_rows(
        documents.project_exclude(students, ["name", "age", "scores.science"]), expected
    )


def test_average_is_empty_for_empty_input_and_null_for_all_null_input(students):
    assert_rows(documents.global_average(students.limit(0), "age", "mean"), [])
    assert_rows(
        documents.global_average(students.filter("_id = 2"), "age", "mean"), [(None,)]
    )


@pytest.mark.parametrize(
    ("text", "ids"),
    [
        ("ROAD", [1, 2]),
        ("story of rail", [3]),
        ("the of", []),
        ("", []),
        ("o'", []),
    ],
)
def test_index_search_matches_full_scan(table, text, ids):
    books = table(
        "_id bigint, title string, author string",
        [
            (1, "Off-Road", None),
            (2, None, "Bo Roads"),
            (3, "The Broad Railroad", "Stories"),
        ],
    )
    fields = ["title", "author"]
    expected = [(key,) for key in ids]
    index = search.build_text_index(books, fields)
    assert_rows(search.search_index(books, index, text).select("_id"), expected)
    assert_rows(search.search_scan(books, fields, text).select("_id"), expected)
