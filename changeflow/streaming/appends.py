"""Micro-batch steps for results that do not depend on event order."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from changeflow.functions.times import hour_start
from changeflow.operators.logs import deduplicate_log
from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import materialize


def append_new_rows(
    batch: DataFrame,
    release: Release,
    tables: Mapping[str, Callable[[DataFrame], DataFrame]],
    day: str | None = None,
) -> None:
    """Apply each table's transform to the batch, deduplicate by `seq` and append the new rows.

    Tables that have the date column `day` are partitioned by it.
    """
    output, min_seq = release.previous, None
    if any(name in output for name in tables):
        min_seq = lit(batch.agg(F.min("seq")).first()[0])
    for name, transform in tables.items():
        new_df = filter_new_rows(
            deduplicate_log(transform(batch)), output, name, min_seq
        )
        release.accumulate(name, new_df, by_day=day if day in new_df.columns else None)


def filter_new_rows(
    df: DataFrame, output: Output, name: str, min_seq: Column | None = None
) -> DataFrame:
    """Return the rows whose `seq` is not already in the table.

    The table is only read from the batch's minimum `seq` onward, so the cost scales with actual
    lateness and no lateness threshold is needed. Passing that value as `min_seq` saves a pass
    over `df`.
    """
    if name not in output:
        return df
    if min_seq is None:
        min_seq = df.agg(F.min("seq")).scalar()
    recent_df = output.read(name).filter(col("seq") >= min_seq)
    return df.join(recent_df, "seq", "left_anti")


def count_by_hour(batch: DataFrame, release: Release) -> None:
    """Aggregate the batch's new `(seq, ts, actor)` events into `hourly_counts` by hour and user."""
    output = release.previous
    hour = hour_start(col("ts"))
    actor = col("actor")
    events = materialize(
        filter_new_rows(deduplicate_log(batch), output, "counted_events")
    )
    # Prefix the key with the hour so that recent counts are clustered within each bucket.
    counts = events.select(
        concat_ws(" ", hour.cast("string"), actor).alias("slot"),
        hour.alias("hour_start"),
        actor.alias("username"),
        lit(1).alias("attempts"),
        col("ts").alias("last_attempt"),
    )
    if "hourly_counts" in output:
        counts = counts.unionByName(
            output.read("hourly_counts", KeySet.of(counts, "slot"))
        )
    totals = counts.groupBy("slot", "hour_start", "username").agg(
        F.sum("attempts").alias("attempts"), F.max("last_attempt").alias("last_attempt")
    )
    release.accumulate("counted_events", events)
    release.upsert("hourly_counts", totals, "slot")
