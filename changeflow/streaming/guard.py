"""Statement-level validation of a streaming change feed.

A row that invalidates a statement may arrive after its other rows were accepted. Each batch
therefore revalidates the affected statements in full and publishes the results that changed.
"""

from pyspark.sql import DataFrame

from changeflow.operators.feeds import validate_changes
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.refusals import Violation
from changeflow.sources.output import Release
from changeflow.streaming.changelog import read_affected_rows, compute_changelog


def guard_statements(batch: DataFrame, release: Release, violation: Violation) -> None:
    """Update the `checked_changes` changelog, in which rejected changes have an `error_code`."""
    affected_df = read_affected_rows(
        release.previous, "checked_changes", batch, key="stmt_id", position="stmt_id"
    )
    changes = (
        batch
        if affected_df is None
        else union_by_name([batch, affected_df.select(*batch.columns)])
    )
    validated_df = deduplicate_log(validate_changes(changes, violation))
    release.accumulate("checked_changes", compute_changelog(affected_df, validated_df))
