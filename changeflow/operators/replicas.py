"""Change data capture (CDC) and replication for keyed tables (see `feeds` for the feed schema).

A change deletes the row with key `old_id`, if any, then upserts `new_row` under `new_id`, if any.
Expanding each change into one *action* per affected key lets keys be processed independently, even
when an update changes the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from changeflow.functions.predicates import holds
from changeflow.operators.digests import prune_matching_ranges
from changeflow.operators.feeds import DELETE, INSERT, UPDATE
from changeflow.operators.joins import union_by_name
from changeflow.operators.lineage import propagate_key_changes
from changeflow.operators.ordering import number_rows
from changeflow.operators.timeline import Timeline, nearest, total
from changeflow.sources.schemas import merge_schemas


def capture_changes(
    before: DataFrame,
    after: DataFrame,
    key: str,
    actor: Column,
    ts: Column,
    first_seq: int = 1,
) -> DataFrame:
    """Diff two snapshots into a feed of net changes, attributed to `actor` at time `ts`.

    Changes are numbered from `first_seq` in key order, and each gets its own statement ID.
    A column missing from either snapshot is treated as null in that snapshot.
    """
    schema = merge_schemas(before.schema, after.schema)
    before, after = prune_matching_ranges(before.to(schema), after.to(schema), key)
    row_image = struct(*_fields(before, key))
    old = before.select(col(key).alias("old_id"), row_image.alias("old_row"))
    new = after.select(col(key).alias("new_id"), row_image.alias("new_row"))
    joined = old.join(new, col("old_id") == col("new_id"), "full")
    changes = joined.filter(~col("old_row").eqNullSafe(col("new_row")))
    seq = col("position") + (first_seq - 1)
    op = when(isnull("old_id"), INSERT).when(isnull("new_id"), DELETE).otherwise(UPDATE)
    metadata = {"seq": seq, "stmt_id": seq, "ts": ts, "actor": actor, "op": op}
    numbered = number_rows(changes, [coalesce("old_id", "new_id")]).withColumns(
        metadata
    )
    return numbered.select(*metadata, "old_id", "new_id", "old_row", "new_row")


def sync_replica(replica: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Apply a change feed in `seq` order. `last_seq` identifies the last change to write each row.

    Only the latest action per key is applied, so out-of-order and duplicate changes are safe.
    Columns missing from the feed's row images keep their values, even when a row's key changes.
    """
    feed_cols = _feed_fields(replica, feed)
    synced = apply_actions(
        replica.select(key, *feed_cols), key_actions(feed, key, feed_cols), key
    )
    if len(feed_cols) < len(_fields(replica, key)):
        synced = synced.join(
            propagate_key_changes(replica.drop(*feed_cols), feed, key), key, "left"
        )
    return synced.select(*replica.columns, "last_seq")


def image_fields(feed: DataFrame) -> StructType:
    """Return the schema of the feed's row images."""
    return feed.schema["new_row"].dataType


def key_actions(feed: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Explode each change by affected key. `row` holds the upserted fields, or null for deletes."""
    old_id, new_id = col("old_id"), col("new_id")
    affected_keys = array(when(~old_id.eqNullSafe(new_id), old_id), new_id)
    return (
        feed.withColumn(key, explode(affected_keys))
        .filter(col(key).isNotNull())
        .withColumn("row", when(col(key) == new_id, _image("new_row", fields)))
    )


def latest_actions(actions: DataFrame, key: str) -> DataFrame:
    """Return the latest action per key by `seq`. Hot keys are pre-aggregated before the shuffle."""
    return actions.groupBy(key).agg(
        F.max("seq").alias("seq"), max_by("row", "seq").alias("row")
    )


def apply_actions(snapshot: DataFrame, actions: DataFrame, key: str) -> DataFrame:
    """Merge `(key, seq, row)` actions into the snapshot and add `last_seq`."""
    unchanged = snapshot.join(actions.select(key).distinct(), key, "left_anti")
    upserts = latest_actions(actions, key).filter(col("row").isNotNull())
    upserts = upserts.select(key, "row.*", col("seq").alias("last_seq"))
    return union_by_name([unchanged, upserts]).select(*snapshot.columns, "last_seq")


def row_history(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history of row versions, numbered per key, with validity intervals.

    The snapshot's version comes first and has a null `valid_from`. A version is closed by the next
    change to its key; until then `is_current` is true and `valid_to` is null.
    """
    actions = key_actions(feed, key, _fields(snapshot, key)).select(
        key, "seq", "ts", "row"
    )
    is_version = col("row").isNotNull()
    versions = (
        Timeline.of(
            union_by_name([actions, _initial_actions(snapshot, key)]), [key], ["seq"]
        )
        .look_back(earlier_versions=total(is_version.cast("int")))
        .look_ahead(valid_to=nearest(col("ts")))
        .rows()
        .filter(is_version)
    )
    return versions.select(
        key,
        (col("earlier_versions") + 1).alias("version_no"),
        col("ts").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "row.*",
    )


def find_drift(replica: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Find changes that conflict with the replica's state just before they are applied.

    `problem` is the first match among `missing_row` (the old key is absent), `stale_image` (its
    row differs from the before image) and `duplicate_key` (another row has the new key).
    """
    is_old_key = holds(col(key) == col("old_id"))
    fields = _feed_fields(replica, feed)
    replica = replica.select(key, *fields)
    expected = when(is_old_key, _image("old_row", fields))
    actions = key_actions(feed, key, fields).select(
        key, "seq", "old_id", "new_id", "row", expected.alias("expected")
    )
    with_previous = (
        Timeline.of(
            union_by_name([_initial_actions(replica, key), actions]), [key], ["seq"]
        )
        # Wrap in a struct so that deletes, which have a null row, are not skipped.
        .look_back(previous=nearest(struct("row"))).rows()
    )
    actual = col("previous.row")
    problem = (
        when(is_old_key & actual.isNull(), "missing_row")
        .when(is_old_key & ~actual.eqNullSafe(col("expected")), "stale_image")
        .when(~is_old_key & actual.isNotNull(), "duplicate_key")
    )
    return (
        with_previous.filter(problem.isNotNull())
        .groupBy("seq", "old_id", "new_id")
        .agg(max_by(problem, is_old_key).alias("problem"))
    )


def _initial_actions(snapshot: DataFrame, key: str) -> DataFrame:
    """Convert the snapshot to actions with no `seq`, so they sort before all changes."""
    return snapshot.select(key, struct(*_fields(snapshot, key)).alias("row"))


def _fields(snapshot: DataFrame, key: str) -> list[str]:
    return [name for name in snapshot.columns if name != key]


def _feed_fields(snapshot: DataFrame, feed: DataFrame) -> list[str]:
    return [name for name in snapshot.columns if name in image_fields(feed).names]


def _image(column: str, fields: Sequence[str]) -> Column:
    """Project a row image onto `fields`. A null image yields a struct of nulls."""
    return struct(*(col(column)[name].alias(name) for name in fields))
