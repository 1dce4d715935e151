"""Running aggregates are the same whether or not keys are sliced, and slices stay small."""

import random

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from changeflow.operators.slicing import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    find_slice_boundaries,
)
from changeflow.operators.timeline import Timeline, largest, nearest, smallest, total
from tests.support.datasets import assert_rows


def random_rows():
    chance = random.Random(1)
    return [
        (
            chance.choice(
                ["hot", "hot", "hot", None, None, f"cold{chance.randrange(40)}"]
            ),
            position or None,
            chance.choice(["a", "b", None]),
            chance.randrange(100) if chance.random() < 0.15 else None,
        )
        for position in range(300)
    ]


def expected_aggregates(values):
    """`values` runs from the closest row outwards."""
    known = [value for value in values if value is not None]
    return (
        next(iter(known), None),
        sum(known),
        min(known, default=None),
        max(known, default=None),
    )


@pytest.mark.parametrize("min_slice_rows", ["4", "100000"])
def test_scans_agree_with_looking_at_every_row(table, configure, min_slice_rows):
    configure({MIN_SLICE_ROWS_SETTING: min_slice_rows})
    rows, value = random_rows(), col("value")
    events = table(
        "key string, position bigint, tag string, value bigint", rows + rows[::7]
    )

    def all_kinds(side):
        return {
            f"{kind.__name__}_{side}": kind(value)
            for kind in (nearest, total, smallest, largest)
        }

    timeline = Timeline.of(events, ["key"], ["position"])
    scanned = (
        timeline.look_back(**all_kinds("before"))
        .look_ahead(**all_kinds("after"))
        .look_back(by=["tag"], same_tag=nearest(value))
    )

    expected = []
    for index, row in enumerate(rows):
        before = [other for other in reversed(rows[:index]) if other[0] == row[0]]
        after = [other for other in rows[index + 1 :] if other[0] == row[0]]
        same_tag = expected_aggregates(
            other[3] for other in before if other[2] == row[2]
        )[0]
        sides = [
            expected_aggregates(other[3] for other in side) for side in (before, after)
        ]
        expected.append((*row, *sides[0], *sides[1], same_tag))
    assert (timeline.sliced is not None) == (min_slice_rows == "4")
    assert_rows(scanned.rows(), expected)


def test_only_the_hot_key_is_cut_and_evenly_despite_uneven_positions(spark, configure):
    configure({MIN_SLICE_ROWS_SETTING: "1000"})
    number = col("id")
    rows = spark.range(60_000).select(
        when(number % 3 == 0, -1).otherwise(number % 2_000).alias("key"),
        (number * number * number).alias("position"),
    )
    whole, hot = find_slice_boundaries(rows, ["key"], ["position"]).split(rows)
    sizes = hot.groupBy("key", SLICE).count().collect()

    assert whole.count() == 40_000
    assert {size.key for size in sizes} == {-1}
    assert max(size["count"] for size in sizes) < 60_000 / 16


def test_a_flood_of_copies_is_merged_before_it_is_gathered(spark, configure):
    configure({MIN_SLICE_ROWS_SETTING: "1000"})
    position = when(col("id") % 3 > 0, col("id")).otherwise(0)
    rows = spark.range(30_000).select(position.alias("key"), position.alias("position"))
    _, hot = find_slice_boundaries(rows, ["key"], ["position"]).split(rows)
    assert hot.count() == 1


def test_a_key_with_all_rows_is_scanned_evenly_by_all_tasks(spark, configure):
    configure({MIN_SLICE_ROWS_SETTING: "1000"})
    rows = spark.range(64_000).withColumn("key", col("id") < 0)
    scanned = Timeline.of(rows, ["key"], ["id"]).look_back(earlier=total(lit(1))).rows()
    right = count_if(col("earlier") == col("id"))
    loads = [
        row[1] for row in scanned.groupBy(spark_partition_id()).agg(right).collect()
    ]
    assert sum(loads) == 64_000 and max(loads) < 1.3 * 64_000 / 8
