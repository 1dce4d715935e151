"""Replication of a change stream into a keyed backup table.

Each backup row is versioned by the `seq` of the change that wrote it. Deletes are stored as
versioned tombstones, so a late change can neither overwrite a newer one nor restore a deleted key.
Each batch therefore only appends versions and never has to look up existing rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from changeflow.operators.lineage import propagate_key_changes, key_changes
from changeflow.operators.replicas import image_fields, key_actions
from changeflow.sources.output import Output, Release
from changeflow.sources.versions import DELETED, VERSION

_MIN_SEQ = -(2**63)


def seed_replica(
    output: Output, snapshot: DataFrame, key: str, cdc_cols: Sequence[str]
) -> None:
    """Initialize the `backup` table from a snapshot, unless it already exists.

    Non-key columns that the change stream does not carry (those not in `cdc_cols`) are stored
    separately in `added_columns`.
    """
    if "backup" in output:
        return
    if output.version:
        raise ValueError(
            f"{output.path} is in use. A backup must start before the first batch."
        )
    added_cols = [name for name in snapshot.columns if name not in (key, *cdc_cols)]
    with output.release() as release:
        initial_versions = snapshot.drop(*added_cols).withColumn(VERSION, lit(_MIN_SEQ))
        release.upsert("backup", initial_versions, key)
        if added_cols:
            release.replace("added_columns", snapshot.select(key, *added_cols))


def merge_changes(batch: DataFrame, release: Release, key: str) -> None:
    """Upsert the batch's latest action for each key into `backup`."""
    actions = key_actions(batch, key, image_fields(batch).names)
    version = col("seq").alias(VERSION)
    is_deleted = isnull("row").alias(DELETED)
    release.upsert("backup", actions.select(key, "row.*", version, is_deleted), key)
    if "added_columns" in release.previous:
        release.accumulate("key_changes", key_changes(batch))


def read_replica(output: Output, key: str) -> DataFrame:
    """Read the backup and join its added columns, accounting for key changes."""
    backup_df = output.read("backup")
    if "added_columns" not in output:
        return backup_df
    added_df = output.read("added_columns").drop(
        *(name for name in backup_df.columns if name != key)
    )
    if "key_changes" in output:
        added_df = propagate_key_changes(added_df, output.read("key_changes"), key)
    return backup_df.join(added_df, key, "left")
