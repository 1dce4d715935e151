"""Ordered batch inserts, where the first failed request stops the rest of its batch.

A skipped request leaves its key available to a later batch, so batches are interdependent. Most
requests are still resolved with joins alone. Only those with conflicting keys need a sequential
fold (see `folding`), and each connected component of conflicting batches is folded independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, when

from changeflow.functions.predicates import is_false_or_null, all_not_null
from changeflow.operators.components import connected_components
from changeflow.operators.folding import FOLD_GROUP, SLICE_KEYS, fold_cells, fold_slices
from changeflow.operators.inserts import DUPLICATE, INSERTED, INVALID, SKIPPED
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.kernels import (
    ATTEMPT,
    BATCH_STOPPED,
    KEY_TAKEN,
    fold_ordered_inserts,
)
from changeflow.operators.slicing import COARSE, find_slice_boundaries
from changeflow.sources.scratch import materialize


def screen_ordered_inserts(
    table: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `status` to each request. Requests must have `seq`, `batch_id` and the `keys` columns.

    In order of precedence, the status is `skipped` after a failure in the same batch, `invalid` for
    a null key, `duplicate` if the key is in the table or was inserted by an earlier request, and
    otherwise `inserted`. `requests` is read several times, so materialize expensive inputs first.
    """
    valid_requests = requests.filter(all_not_null(*keys))
    invalid_requests = requests.filter(~all_not_null(*keys))
    known_failures = union_by_name(
        [invalid_requests, join_null_safe(valid_requests, table, keys, "left_semi")]
    )
    known_stop_seqs = materialize(_first_failure_per_batch(known_failures))

    candidates = _with_stop_seq(valid_requests, known_stop_seqs).filter(
        is_false_or_null(col("seq") >= col("_stop"))
    )
    attempts = candidates.select("seq", "batch_id", to_json(struct(*keys)).alias("key"))
    key_stats = attempts.groupBy("key").agg(
        count("*").alias("n"), F.min("batch_id").alias("rival")
    )
    conflicts = join_null_safe(
        attempts, key_stats.filter(col("n") > 1).drop("n"), ["key"], "inner"
    )
    duplicates = _resolve_key_conflicts(
        _assign_fold_groups(materialize(conflicts))
    ).filter(~col("inserted"))

    status = (
        when(col("seq") > col("_stop"), SKIPPED)
        .when(~all_not_null(*keys), INVALID)
        .when(col("seq") == col("_stop"), DUPLICATE)
        .otherwise(INSERTED)
    )
    stop_seqs = _first_failure_per_batch(union_by_name([known_stop_seqs, duplicates]))
    return (
        _with_stop_seq(requests, stop_seqs).withColumn("status", status).drop("_stop")
    )


def _first_failure_per_batch(failures: DataFrame) -> DataFrame:
    return failures.groupBy("batch_id").agg(F.min("seq").alias("seq"))


def _with_stop_seq(requests: DataFrame, stop_seqs: DataFrame) -> DataFrame:
    return join_null_safe(
        requests, stop_seqs.withColumnRenamed("seq", "_stop"), ["batch_id"]
    )


def _assign_fold_groups(attempts: DataFrame) -> DataFrame:
    """Assign batches with direct or transitive key conflicts to the same fold group."""
    components = connected_components(attempts, "batch_id", "rival").toDF(
        "batch_id", "group"
    )
    fold_group = coalesce("group", "batch_id").alias(FOLD_GROUP)
    kind = lit(ATTEMPT).alias("kind")
    return join_null_safe(attempts, components, ["batch_id"]).select(
        fold_group, kind, "seq", "batch_id", "key"
    )


def _resolve_key_conflicts(attempts: DataFrame) -> DataFrame:
    """Add an `inserted` flag, which is false for attempts that fail on a duplicate key."""
    boundaries = find_slice_boundaries(attempts, [FOLD_GROUP], ["seq"], COARSE)
    if boundaries is None:
        return _fold(attempts)
    unsliced, sliced = boundaries.split(attempts)
    state_refs = union_by_name(
        [sliced.select(*SLICE_KEYS, "key"), sliced.select(*SLICE_KEYS, "batch_id")]
    )
    return union_by_name(
        [_fold(unsliced), fold_slices(sliced, state_refs, _fold, _closing_state)]
    )


def _fold(entries: DataFrame) -> DataFrame:
    return fold_cells(entries, fold_ordered_inserts, "inserted boolean")


def _closing_state(folded: DataFrame) -> DataFrame:
    """Return the state at the end of a slice: the existing keys and the stopped batches."""

    def select_state(kind: int, column: str, inserted: bool) -> DataFrame:
        state_rows = folded.filter(
            (col("kind") == kind) | (col("inserted") == inserted)
        )
        return state_rows.select(FOLD_GROUP, column, lit(kind).alias("kind"))

    return union_by_name(
        [
            select_state(KEY_TAKEN, "key", True),
            select_state(BATCH_STOPPED, "batch_id", False),
        ]
    )
