"""Append-only changelog tables that support retractions.

A late event may invalidate results that were already published. A changelog records this by
appending the old row with `weight` -1 and the new row with +1. Consumers can read it as a change
feed or consolidate it into the current table. Filters on that table are pushed down to the scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.sources.output import Output
from changeflow.sources.scratch import materialize

WEIGHT = "weight"


def added(df: DataFrame) -> DataFrame:
    return df.withColumn(WEIGHT, lit(1).cast("bigint"))


def as_retractions(df: DataFrame) -> DataFrame:
    return df.withColumn(WEIGHT, lit(-1).cast("bigint"))


def consolidate(changelog: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop those that cancel out."""
    columns = [name for name in changelog.columns if name != WEIGHT]
    return (
        changelog.groupBy(*columns)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .filter(col(WEIGHT) != 0)
    )


def compute_changelog(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Return the insertions and retractions that turn `before` (empty if None) into `after`."""
    return (
        added(after)
        if before is None
        else consolidate(union_by_name([added(after), as_retractions(before)]))
    )


def get_current_rows(changelog: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the rows that have not been retracted. If given, `columns` must include the key."""
    return consolidate(
        changelog.select(*columns, WEIGHT) if columns else changelog
    ).drop(WEIGHT)


def consolidate_by_key(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for state changelogs that sorts by key to enable data skipping."""
    return lambda changelog: consolidate(changelog).sortWithinPartitions(key)


def read_affected_rows(
    output: Output,
    name: str,
    batch: DataFrame,
    key: str,
    position: str,
    horizon: str | None = None,
    day: str | None = None,
) -> DataFrame | None:
    """Return the current changelog rows that a batch may affect, or None for the first batch.

    These are the rows for the batch's keys whose `horizon` (by default, their `position`) is at or
    after the key's minimum `position` in the batch. Older pages are skipped using the statistics of
    the horizon column or, if given, its date column `day`. Both join sides grow with the batch, so
    a shuffle join is used to avoid broadcasting either through the driver.
    """
    if name not in output:
        return None
    horizon_col = col(horizon or position)
    lower_bound = batch.agg(F.min(day or position)).scalar()
    recent_df = output.read(name).filter(
        (col(day) if day else horizon_col) >= lower_bound
    )
    earliest_df = (
        batch.groupBy(key).agg(F.min(position).alias("_earliest")).hint("shuffle_hash")
    )
    affected_df = join_null_safe(recent_df, earliest_df, [key], "inner").filter(
        horizon_col >= col("_earliest")
    )
    return materialize(get_current_rows(affected_df.drop("_earliest")))
