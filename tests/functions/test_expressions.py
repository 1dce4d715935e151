"""Edge case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, parse_json
from pyspark.sql.types import LongType, StructType

from changeflow.functions import numbers, predicates, strict_json, text, times
from changeflow.functions.terms import terms
from tests.support import models
from tests.support.messy import AUTHORS, MALFORMED_BODIES, TITLES

X = "x"


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression on column `x` for each input value."""

    def evaluate_expression(expression, data_type, values):
        df = table(f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(col(X))).collect()]

    return evaluate_expression


def to_decimals(*amounts):
    return [amount and Decimal(amount) for amount in amounts]


def test_round_to_integer_rounds_half_away_from_zero(evaluate):
    amounts = to_decimals("250.50", "-250.50", "250.49", None)
    rounded = evaluate(
        lambda x: numbers.round_to_type(x, LongType()), "decimal(18,2)", amounts
    )
    assert rounded == [251, -251, 250, None]


def test_cents_round_trip_preserves_max_amount(evaluate):
    amounts = to_decimals("9999999999999999.99", "-0.01", None)
    round_tripped = evaluate(
        lambda x: numbers.from_cents(numbers.to_cents(x)), "decimal(18,2)", amounts
    )
    assert round_tripped == amounts


@pytest.mark.parametrize("sign", [1, -1])
def test_avg_money_avoids_double_rounding(spark, sign):
    amounts = spark.range(20_001).select(
        ((col("id") < 10_000).cast("int") * sign).alias("cents")
    )
    mean = numbers.avg_money(numbers.from_cents(col("cents")))
    assert amounts.agg(mean).first()[0] == 0
    assert amounts.limit(20_000).agg(mean).first()[0] == sign * Decimal("0.01")


def test_number_text_strips_trailing_zeros(evaluate):
    amounts = to_decimals("24000.00", "10.50", "0.25", "0.00", "-100.10", "0.05", None)
    formatted = evaluate(text.number_text, "decimal(18,2)", amounts)
    assert formatted == ["24000", "10.5", "0.25", "0", "-100.1", "0.05", None]


def test_email_handle_takes_one_code_point_and_skips_nulls(evaluate):
    names = ["weiß", "😀x", " a", "", None]
    handles = evaluate(lambda x: text.email_handle(x, x), "string", names)
    assert handles == ["WWEISS", "😀😀X", "  A", None, None]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (times.iso_text, "2025-03-09 02:30:09"),
        (times.clock_text, "02:30:09"),
        (times.audit_text, "09/MAR/2025 02:30:09"),
        (times.whole_seconds, datetime(2025, 3, 9, 2, 30, 9)),
        (times.hour_start, datetime(2025, 3, 9, 2)),
        (
            lambda x: times.minutes_between(
                times.timestamp_literal("2025-03-09T01:00"), x
            ),
            Decimal("90.16"),
        ),
    ],
)
def test_timestamp_in_dst_gap_is_not_shifted(evaluate, expression, expected):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 9, 300_000)
    assert evaluate(expression, "timestamp_ntz", [dst_gap_timestamp]) == [expected]


def test_timestamp_literal_rejects_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal("2025-03-09T01:00+02:00")


def test_business_hours_include_start_and_exclude_end(evaluate):
    times_of_day = ["07:59:59", "08:00:00", "17:59:59", "18:00:00"]
    timestamps = [
        datetime.fromisoformat(f"2025-03-09T{time_of_day}")
        for time_of_day in times_of_day
    ]
    outside_hours = evaluate(
        lambda x: times.is_outside_hours(x, 8, 18), "timestamp_ntz", timestamps
    )
    assert outside_hours == [True, False, False, True]


def test_null_field_matches_only_not_equal_and_equals_null(evaluate):
    def build_predicate_array(_x):
        conditions = [
            predicates.equals(X, 20),
            predicates.not_equal(X, 20),
            predicates.in_range(X, up_to=20),
        ]
        return array(*map(predicates.holds, conditions), predicates.equals(X, None))

    assert evaluate(build_predicate_array, "bigint", [20, 21, None]) == [
        [True, False, True, False],
        [False, True, False, False],
        [False, True, False, True],
    ]


def test_regex_uses_unicode_case_folding_and_unix_line_endings(evaluate):
    names = ["ЖУК", "жук\n", "жук\r\n", "жук\u2028", "жук "]
    matches = evaluate(
        lambda _x: predicates.matches(X, "жук$", ignore_case=True), "string", names
    )
    assert matches == [True, True, False, False, False]


def test_terms_match_reference_tokenizer(evaluate):
    texts = [
        *TITLES,
        *AUTHORS,
        "İstanbul ΟΔΟΣ",
        "as is its thes",
        "x² Ⅷ",
        "word " * 5_000,
        None,
    ]
    assert evaluate(terms, "string", texts) == [models.terms(value) for value in texts]


def test_strict_json_requires_single_complete_object(evaluate):
    bodies = [
        *MALFORMED_BODIES,
        ' {"a": 1}\n',
        '{"a": 1}, 0]',
        '{"a": [1',
        "\ufeff{}",
        None,
    ]
    parsed = evaluate(
        lambda x: strict_json.is_object(strict_json.parse_strict(x)), "string", bodies
    )
    assert parsed == [models.parse_body(body, {})[0] != "malformed" for body in bodies]


def test_matches_type_validates_nested_fields(evaluate):
    schema = StructType.fromDDL("parts array<struct<weight double, spare boolean>>")
    expected_by_json = {
        '{"parts": [{"weight": 1}, {"weight": 1.5, "spare": true}, {"weight": 1e3}, null]}': True,
        '{"parts": null, "Parts": 1}': True,
        '{"parts": [{"weight": "1"}]}': False,
        '{"parts": [{"spare": 1}]}': False,
        '{"parts": [[]]}': False,
        '{"parts": {}}': False,
    }
    actual = evaluate(
        lambda x: strict_json.matches_type(parse_json(x), schema),
        "string",
        expected_by_json,
    )
    assert actual == list(expected_by_json.values())
