"""Test joins, ordering, inserts, schema conformance, rules and SQL routines."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, when

from changeflow.operators import inserts, joins, ordering, routines
from changeflow.operators.conformance import conform_rows
from changeflow.operators.rules import AmountAdjuster, Band
from tests.support.datasets import assert_rows


@pytest.fixture
def people(table):
    return table(
        "id bigint, name string", [(1, "Ana"), (3, "Bo"), (4, "Bo"), (9, None)]
    )


def test_null_safe_join_with_aggregate_allows_skew_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = when(col("id") % 3 > 0, col("id") % 500)
    df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    key_counts = df.groupBy("key").count()
    joined_df = joins.join_null_safe(df, key_counts, ["key"]).agg(
        F.sum("id"), F.max("count")
    )

    assert joined_df.collect() == [(60_000 * 59_999 // 2, 20_000)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_reports_missing_and_ambiguous_keys(table, people):
    lookup_keys = table("name string", [("Ana",), ("Ana",), ("Bo",), ("ana",), (None,)])
    assert_rows(
        joins.lookup_exact(people, lookup_keys, "name", ["id"]),
        [
            ("Ana", 1, "ok", 1),
            ("Bo", 2, "too_many_rows", None),
            ("ana", 0, "no_data_found", None),
        ],
    )


@pytest.mark.parametrize(
    ("name", "problem"), [("Bo", "too_many_rows"), ("Cy", "no_data_found")]
)
def test_strict_lookup_raises_on_missing_or_ambiguous_key(table, people, name, problem):
    lookup_keys = table("name string", [("Ana",), (name,)])
    with pytest.raises(SparkRuntimeException, match=f"{problem} for name {name}"):
        joins.lookup_exact(people, lookup_keys, "name", ["id"], strict=True).collect()


def test_row_numbers_and_running_totals_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(500).repartition(5).withColumn("odd", nullif(col("id") % 2, lit(0)))
    )

    numbered_df = ordering.number_rows(df, [desc("id")])
    assert_rows(numbered_df.drop("odd"), [(n, 500 - n) for n in range(500)])
    totals = ordering.running_totals(df, ["id"], {"odds": "odd"})
    assert_rows(totals.drop("odd"), [(n, (n + 1) // 2) for n in range(500)])


@pytest.mark.parametrize("skip", [0, 5, ordering.MAX_TOP_K_ROWS + 1, 1_198, 5_000])
def test_paginates_and_skips_rows_at_any_offset(spark, skip):
    df = spark.range(1_200).repartition(3)
    ids = range(1_200)
    expected_page = [(n, n - skip + 1) for n in ids[skip : skip + 5]]
    assert_rows(ordering.page_rows(df, ["id"], size=5, skip=skip), expected_page)
    assert_rows(ordering.skip_rows(df, "id", skip), [(n,) for n in ids[skip:]])


def test_appends_rows_by_name_with_defaults_or_by_position(table, people):
    aligned_df = inserts.align_to_schema(
        table("id double", [(6.5,), (None,)]), people.schema, {"name": "?", "id": 0}
    )
    assert_rows(aligned_df, [(7, "?"), (None, "?")])

    positional_df = table("a int, b string", [(5, "Cy")])
    assert_rows(
        inserts.append_rows(people, positional_df, by_position=True),
        [*people.collect(), (5, "Cy")],
    )
    with pytest.raises(ValueError, match="Expected 2 columns"):
        inserts.append_rows(people, positional_df.drop("b"), by_position=True)


def test_count_based_ids_collide_when_existing_keys_have_gaps(table):
    existing_df = table("id bigint", [(1,), (3,)])
    requests = table("seq bigint", [(70,), (20,)])
    assert_rows(
        inserts.assign_request_ids(existing_df, requests, "id"),
        [(20, 3, True, 4), (70, 4, False, 5)],
    )


def test_insert_missing_parents_uses_earliest_request_and_is_idempotent(table, people):
    requests = table(
        "seq bigint, id bigint, name string",
        [(2, 5, "late"), (1, 5, None), (3, 1, "x")],
    )
    parents = inserts.insert_missing_parents(people, requests, "id")
    assert_rows(parents.dropna(subset="created_seq"), [(5, None, 1)])
    rerun_df = inserts.insert_missing_parents(parents, requests, "id")
    assert_rows(rerun_df.drop("created_seq"), parents.drop("created_seq"))


def test_conform_rows_casts_or_rejects_without_truncating(table):
    df = table(
        "name string, bonus decimal(6,2), floor string",
        [
            ("😀😀😀", Decimal("250.50"), "7"),
            (None, None, None),
            ("four", Decimal(1), "seventh"),
        ],
    )
    valid_df, invalid_df = conform_rows(df, "name varchar(3), bonus bigint, floor int")
    assert_rows(valid_df, [("😀😀😀", 251, 7), (None, None, None)])
    assert_rows(invalid_df, [("four", 1, "seventh", "name", "floor")])


@pytest.mark.parametrize(
    ("missing_rate", "without_rate"), [(None, None), (0, Decimal("120.00"))]
)
def test_applies_first_matching_band_with_optional_default_rate(
    table, missing_rate, without_rate
):
    bands = [Band(at_least=200, add=1), Band(up_to=200, add=20, times_rate=True)]
    rate = Decimal("0.50")
    df = table(
        "pay decimal(18,2), rate decimal(4,2)",
        [
            (Decimal(200), rate),
            (Decimal("199.99"), rate),
            (Decimal(100), None),
            (None, rate),
        ],
    )
    adjusted_df = AmountAdjuster("pay", rate="rate", missing_rate=missing_rate).apply(
        df, bands
    )
    assert [row.pay for row in adjusted_df.collect()] == [
        201,
        Decimal("329.99"),
        without_rate,
        None,
    ]


def test_routines_are_callable_from_sql(spark, people):
    routines.register_lookup("person", people, "id", ["name"])
    routines.register_increment(spark, "plus_ten", 10)
    assert_rows(spark.sql("SELECT name, plus_ten(50) FROM person(3)"), [("Bo", 60)])
