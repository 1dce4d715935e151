"""Incrementally settle transfer requests.

A late request can invalidate later verdicts in the same ledger. Each batch therefore rolls back
the affected ledgers to their earliest new request, replays the requests from that point, and
publishes the changed verdicts together with the resulting balance updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from changeflow.functions.numbers import MONEY
from changeflow.operators.joins import union_by_name
from changeflow.operators.postings import filter_accepted, explode_legs
from changeflow.operators.settlement import screen_transfers
from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import materialize
from changeflow.streaming.changelog import (
    WEIGHT,
    read_affected_rows,
    compute_changelog,
    as_retractions,
)


def seed_balances(output: Output, accounts: DataFrame) -> None:
    """Initialize the `balances` table from `accounts` if it does not exist yet."""
    if "balances" not in output:
        with output.release() as release:
            release.upsert("balances", accounts, "acc_id")


def settle_transfers(batch: DataFrame, release: Release) -> None:
    """Update the `verdicts` changelog and upsert `balances`, reading only the affected accounts."""
    prev_verdicts = read_affected_rows(
        release.previous, "verdicts", batch, key="ledger_id", position="seq"
    )
    requests = batch if prev_verdicts is None else union_by_name([batch, prev_verdicts])
    accounts = materialize(
        release.previous.read("balances", KeySet.of(explode_legs(requests), "acc_id"))
    )
    rolled_back_accounts = (
        accounts
        if prev_verdicts is None
        else _apply_balance_changes(accounts, as_retractions(prev_verdicts))
    )

    verdicts = materialize(
        screen_transfers(rolled_back_accounts, requests).select(
            *batch.columns, "status"
        )
    )
    changes = compute_changelog(prev_verdicts, verdicts)
    changed_accounts = _apply_balance_changes(accounts, changes).filter(
        col("_movement") != 0
    )
    release.accumulate("verdicts", changes)
    release.upsert("balances", changed_accounts.select(*accounts.columns), "acc_id")


def _apply_balance_changes(accounts: DataFrame, changelog: DataFrame) -> DataFrame:
    """Apply a verdict changelog to account balances, adding the net change as `_movement`."""
    amount = col("signed_amount") * col(WEIGHT).cast("int")
    movements = (
        explode_legs(filter_accepted(changelog))
        .groupBy("acc_id")
        .agg(F.sum(amount).alias("_movement"))
    )
    balance = (col("balance") + zeroifnull("_movement")).cast(MONEY)
    return accounts.join(movements, "acc_id", "left").withColumn("balance", balance)
