"""Row lineage across changes that modify the key or value used to match rows.

A row holds a value for an *interval*, which ends at the next change that moves all rows with that
value. Each interval therefore has at most one successor, and a row's final state is found by
following the chain of intervals to its end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from changeflow.functions.predicates import is_false_or_null, all_not_null
from changeflow.operators.chains import follow_chains
from changeflow.operators.feeds import DELETE, INSERT, UPDATE, affects_row
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.timeline import Timeline, largest, nearest, total
from changeflow.sources.scratch import materialize


def key_lineage(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Trace each snapshot row through key changes to its `final_id`, which is null if deleted.

    Also returns the number of `changes` applied to the row, how many of them changed its key
    (`renumberings`) and the `seq` of the last change (`last_seq`).
    """
    initial_values = snapshot.select(col(key).alias("value"))
    steps = feed.select(
        "seq",
        col("old_id").alias("value"),
        col("new_id").alias("target"),
        isnull("new_id").alias("removes"),
    )
    return _trace_values(initial_values, steps).select(
        col("value").alias(key),
        col("final_value").alias("final_id"),
        col("steps").alias("changes"),
        (col("moves") - col("removed").cast("int")).alias("renumberings"),
        "last_seq",
    )


def key_changes(feed: DataFrame) -> DataFrame:
    """Return `seq`, `old_id` and `new_id` for inserts, deletes and updates that change the key."""
    return feed.filter(~col("old_id").eqNullSafe(col("new_id")))[
        "seq", "old_id", "new_id"
    ]


def propagate_key_changes(children: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Cascade key changes from a parent table's feed to child rows that the feed does not track.

    A child follows its parent through any chain of key updates. It is dropped when the parent is
    deleted or overwritten, so a reused key inherits no rows. Updates that keep the key are ignored.
    """
    old_id, new_id = col("old_id"), col("new_id")
    events = key_changes(feed).withColumn(
        key, explode(array_compact(array(old_id, new_id)))
    )
    incoming_seq = when((col(key) == new_id) & old_id.isNotNull(), col("seq"))
    # Wrap in a struct so that an event with a null `incoming_seq` still masks earlier events.
    timeline = Timeline.of(events, [key], ["seq"]).look_back(
        previous=nearest(struct(incoming_seq.alias("arrival")))
    )
    key_updates = timeline.rows().filter((col(key) == old_id) & new_id.isNotNull())
    links = key_updates.select(
        col("seq").alias("node"),
        col("previous.arrival").alias("next_node"),
        when(isnull("previous"), old_id).alias("origin"),
    )
    last_events = materialize(
        events.groupBy(key).agg(max_by(incoming_seq, "seq").alias("node"))
    )
    key_mapping = last_events.join(follow_chains(links, [], ["origin"]), "node")
    rekeyed = children.join(key_mapping["origin", key].toDF(key, "_destination"), key)
    rekeyed = rekeyed.withColumn(key, col("_destination")).drop("_destination")
    return children.join(last_events, key, "left_anti").unionByName(rekeyed)


def sync_by_value(snapshot: DataFrame, feed: DataFrame, field: str) -> DataFrame:
    """Apply a feed to a keyless replica of one field, matching on the field's value.

    An update or delete affects all rows that have the old value at that point, so rows that
    converge on a value receive the same changes from then on. Nulls never match.
    """
    op = col("op")
    old = col("old_row")[field]
    new = col("new_row")[field]
    affects_field = affects_row() & (
        op.isin(INSERT, DELETE) | ((op == UPDATE) & ~old.eqNullSafe(new))
    )
    changes = materialize(
        deduplicate_log(
            feed.filter(affects_field), "op", old.alias("old"), new.alias("new")
        )
    )
    inserted = changes.filter(op == INSERT).select("seq", col("new").alias("value"))
    steps = changes.filter(op != INSERT).select(
        "seq",
        col("old").alias("value"),
        when(op == UPDATE, col("new")).alias("target"),
        (op == DELETE).alias("removes"),
    )
    final_states = _trace_values(
        union_by_name([inserted, steps.select("value")]), steps
    )

    is_initial = isnull("seq")
    snapshot_rows = snapshot.select(col(field).alias("value"))
    snapshot_rows = join_null_safe(
        snapshot_rows, final_states.filter(is_initial), ["value"]
    )
    all_rows = union_by_name([snapshot_rows, final_states.filter(~is_initial)])
    final_value = when(col("steps") > 0, col("final_value")).otherwise(col("value"))
    return all_rows.filter(is_false_or_null(col("removed"))).select(
        final_value.alias(field)
    )


def _trace_values(initial_values: DataFrame, steps: DataFrame) -> DataFrame:
    """Resolve the final state of each distinct initial `value` and starting `seq`.

    A null `seq` means the value predates all steps. At its `seq`, a step updates all rows with
    `value` to `target`, or deletes them if `removes` is set. The result adds the `final_value`, a
    `removed` flag, the number of `steps` applied, how many of them changed the value (`moves`) and
    the `seq` of the last step (`last_seq`).
    """
    steps = steps.filter(all_not_null("value"))
    steps = steps.withColumn("is_move", is_false_or_null(col("value") == col("target")))
    target_values = steps.filter("is_move").select(
        "seq", col("target").alias("value"), col("seq").alias("node"), "removes"
    )
    events = union_by_name(
        [
            steps.select("value", "seq", "is_move", lit(False).alias("is_stay")),
            union_by_name([target_values, initial_values]).withColumn(
                "is_stay", lit(True)
            ),
        ]
    )

    is_step = ~col("is_stay")
    is_move = col("is_move")
    intervals = (
        Timeline.of(events, ["value"], ["seq", "is_stay"])
        .look_ahead(
            later_steps=total(is_step.cast("int")),
            last_step=largest(when(is_step, col("seq"))),
            next_node=nearest(when(is_move, col("seq"))),
        )
        .look_ahead(steps_after_leaving=nearest(when(is_move, col("later_steps"))))
        .rows()
        .filter("is_stay")
        .select(
            "value",
            "seq",
            "node",
            "next_node",
            (col("later_steps") - zeroifnull("steps_after_leaving")).alias("steps"),
            isnotnull("next_node").cast("bigint").alias("moves"),
            col("value").alias("final_value"),
            coalesce("removes", lit(False)).alias("removed"),
            coalesce("last_step", "node").alias("last_seq"),
        )
    )
    final_states = follow_chains(
        intervals, ["steps", "moves"], ["final_value", "removed", "last_seq"]
    )
    return final_states.filter(isnull("node")).drop("node")
