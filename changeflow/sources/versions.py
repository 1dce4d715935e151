"""Merge-on-read for keyed tables stored as a bucketed base plus deltas of versioned rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

VERSION, DELETED = "_version", "_deleted"


def newest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return each key's latest version, including tombstones, sorted by key within partitions."""
    value_cols = [name for name in versions.columns if name != key]
    latest = versions.groupBy(key).agg(
        max_by(struct(*value_cols), VERSION).alias("_row")
    )
    return (
        latest.select(key, "_row.*")
        .to(versions.schema.toNullable())
        .sortWithinPartitions(key)
    )


def merge_latest_versions(
    base_df: DataFrame, delta_df: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Return the latest row for each key across the base and its deltas.

    The deltas are repartitioned to match the base's buckets, so the base is not shuffled.
    """

    def drop_superseded(
        df: DataFrame, other_df: DataFrame, keep_ties: bool
    ) -> DataFrame:
        version = col(VERSION)
        other_version = col("_rival")
        is_superseded = (col(key) == col("_key")) & (
            version < other_version if keep_ties else version <= other_version
        )
        return df.join(
            other_df[key, VERSION].toDF("_key", "_rival"), is_superseded, "left_anti"
        )

    delta_df = newest_versions(delta_df.repartition(buckets, key), key)
    return drop_superseded(base_df, delta_df, keep_ties=True).unionByName(
        drop_superseded(delta_df, base_df, keep_ties=False)
    )


def get_live_rows(latest_df: DataFrame) -> DataFrame:
    """Drop tombstones and versioning columns from a DataFrame with one version per key."""
    return latest_df.filter(~col(DELETED)).drop(VERSION, DELETED)
