"""Test consistency invariants between snapshots and change feeds."""

import pytest
from pyspark.sql.functions import col, lit, localtimestamp

from changeflow.operators import feeds, replicas
from changeflow.plans.policy import salary_over_cap
from changeflow.sources.tables import scan_table
from tests.support.datasets import assert_rows

KEY = "employee_id"


@pytest.fixture
def before(spark, messy):
    return scan_table(spark, messy.path, "employees")


@pytest.fixture
def feed(spark, messy):
    return scan_table(spark, messy.path, "employee_changes")


def apply_feed(snapshot, feed):
    return replicas.sync_replica(snapshot, feed, KEY).drop("last_seq")


def test_captured_changes_reproduce_target_snapshot_without_drift(before, feed):
    after = apply_feed(before, feed)
    changes = replicas.capture_changes(
        before, after, KEY, lit("ANA"), localtimestamp(), 50
    )
    assert changes.dtypes == feed.dtypes
    assert_rows(changes.select("seq"), [(50 + n,) for n in range(changes.count())])
    assert_rows(apply_feed(before, changes), after)
    assert_rows(replicas.find_drift(before, changes, KEY), [])


def test_applying_feed_is_idempotent(before, feed):
    after = apply_feed(before, feed)
    assert_rows(apply_feed(after, feed), after)


@pytest.mark.parametrize("scope", ["statement", "row"])
def test_validation_split_preserves_all_changes(feed, scope):
    accepted_df, rejected_df = feeds.split_valid_changes(feed, salary_over_cap(), scope)
    assert_rows(accepted_df.unionByName(rejected_df.select(*feed.columns)), feed)
    assert accepted_df.filter(salary_over_cap().condition).isEmpty()
    assert rejected_df.filter(~col("offends")).isEmpty() == (scope == "row")
