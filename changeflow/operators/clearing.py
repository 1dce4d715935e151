"""Settle transfers that may cross ledgers, without putting all ledgers in one fold group.

Each ledger starts as its own fold group. A cross-group transfer is decided in the source group,
and its credit is propagated to the destination group. Initially no credits are applied. Groups
with stale credits are settled again until the verdicts converge. A verdict depends only on earlier
ones, so every pass corrects the earliest incorrect credit, and the result is exact.

A chain of transfers that fund one another would take one pass per transfer, so the groups along
such chains are merged every few passes. Groups that have converged stay separate.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when

from changeflow.functions.predicates import holds, all_not_null
from changeflow.operators.components import connected_components
from changeflow.operators.folding import FOLD_GROUP
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.kernels import (
    ACCEPTED,
    INCOMING_CREDIT,
    INSUFFICIENT,
    OUTGOING_TRANSFER,
    TRANSFER,
)
from changeflow.operators.logs import deduplicate_log
from changeflow.operators.settlement import (
    opening_entries,
    request_entries,
    settle_fold_groups,
)
from changeflow.operators.timeline import Timeline, nearest
from changeflow.sources.scratch import ScratchTable, materialize, scratch_scope

PASSES_PER_MERGE = 4


def screen_across_ledgers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the `settlement` verdicts, allowing transfers between accounts in any ledgers."""
    spark = accounts.sparkSession
    accounts_table, transfers_table, paid_table = (
        ScratchTable(spark) for _ in range(3)
    )
    accounts = accounts.withColumn(FOLD_GROUP, col("ledger_id"))
    routed = transfers_table.replace(_route(transfers, accounts))
    paid = routed.limit(0)
    stale_groups = routed.filter(_is_cross_ledger()).select(FOLD_GROUP).distinct()

    with ScratchTable(spark) as stale_table:
        for pass_number in itertools.count(1):
            state = _LedgerState(accounts, routed, paid)
            with scratch_scope(spark):
                changed = materialize(state.flipped(stale_groups))
                if changed.isEmpty():
                    break
                if pass_number % PASSES_PER_MERGE == 0:
                    accounts = accounts_table.replace(
                        state.merged_along_chains(changed)
                    )
                    routed = transfers_table.replace(_route(transfers, accounts))
                payees = accounts.join(
                    changed.select(col("dst_acc").alias("acc_id")), "acc_id"
                )
                stale_groups = stale_table.replace(payees.select(FOLD_GROUP).distinct())
                still_paid = paid.join(changed, "seq", "left_anti")
                newly_paid = changed.join(paid, "seq", "left_anti")
                paid = paid_table.replace(still_paid.unionByName(newly_paid))
    return settle_fold_groups(state.entries())


@dataclass(frozen=True)
class _LedgerState:
    """Accounts and transfers with their fold groups, and the cross-group transfers marked `paid`."""

    accounts: DataFrame
    transfers: DataFrame
    paid: DataFrame

    def entries(self) -> DataFrame:
        kind = when(_is_cross_ledger(), OUTGOING_TRANSFER).otherwise(TRANSFER)
        credits = self.transfers.filter(_is_cross_ledger()).join(
            self.paid.select("seq"), "seq", "left_semi"
        )
        return union_by_name(
            [
                opening_entries(self.accounts),
                request_entries(self.transfers, kind),
                request_entries(
                    credits.withColumn(FOLD_GROUP, col("dst_book")), INCOMING_CREDIT
                ),
            ]
        )

    def flipped(self, stale_groups: DataFrame) -> DataFrame:
        """Settle stale groups again and return the cross-group transfers whose verdict changed."""
        verdicts = settle_fold_groups(
            join_null_safe(self.entries(), stale_groups, [FOLD_GROUP], "left_semi")
        )
        return (
            deduplicate_log(self.transfers.filter(_is_cross_ledger()))
            .join(verdicts.select("seq", "status"), "seq")
            .join(self.paid.select("seq", lit(True).alias("was_paid")), "seq", "left")
            .filter((col("status") == ACCEPTED) != holds(col("was_paid")))
            .drop("status", "was_paid")
        )

    def merged_along_chains(self, changed: DataFrame) -> DataFrame:
        """Return the accounts with fold groups merged along each chain with a changed verdict."""
        dependencies = _find_transfer_dependencies(
            settle_fold_groups(self.entries()), changed
        )
        chains = connected_components(dependencies, "seq", "next_seq").toDF(
            "seq", "chain"
        )
        changed_chains = (
            chains.join(changed, "seq", "left_semi").select("chain").distinct()
        )
        members = union_by_name(
            [
                join_null_safe(chains, changed_chains, ["chain"], "left_semi"),
                changed.select("seq"),
            ]
        )
        edges = self.transfers.join(members, "seq", "left_semi")
        merged = connected_components(edges, "src_book", "dst_book").toDF(
            FOLD_GROUP, "merged"
        )
        accounts = join_null_safe(self.accounts, merged, [FOLD_GROUP])
        return accounts.withColumn(FOLD_GROUP, coalesce("merged", FOLD_GROUP)).drop(
            "merged"
        )


def _is_cross_ledger() -> Column:
    return (col("src_book") != col("dst_book")) & (col("amount") > 0)


def _route(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each transfer's source and destination fold groups, and assign it to the source group.

    A transfer from an unknown account is rejected the same way in any group.
    """
    for side in ("src", "dst"):
        account_groups = accounts.select("acc_id", FOLD_GROUP).toDF(
            f"{side}_acc", f"{side}_book"
        )
        transfers = join_null_safe(transfers, account_groups, [f"{side}_acc"])
    return transfers.withColumn(FOLD_GROUP, coalesce("src_book", "ledger_id"))


def _find_transfer_dependencies(verdicts: DataFrame, changed: DataFrame) -> DataFrame:
    """Pair each transfer with its payee's next request, if that verdict depends on the credit.

    A transfer has at most one successor, so chains stay separate even if all ledgers are connected.
    """
    accepted = col("status") == ACCEPTED
    is_debit = col("leg") == 0
    rows = (
        verdicts.filter(
            col("status").isin(ACCEPTED, INSUFFICIENT) & all_not_null("dst_acc")
        )
        .join(changed.select("seq", lit(True).alias("flipped")), "seq", "left")
        .select(
            "seq",
            "amount",
            accepted.alias("accepted"),
            (accepted != holds(col("flipped"))).alias("credited"),
            F.abs(col("source_balance") - col("amount")).alias("margin"),
            posexplode(array("src_acc", "dst_acc")).alias("leg", "acc_id"),
        )
    )
    next_debit = nearest(when(is_debit, struct("seq", "accepted", "margin")))
    legs = Timeline.of(materialize(rows), ["acc_id"], ["seq", "leg"]).look_ahead(
        next=next_debit
    )
    return (
        legs.rows()
        .filter(~is_debit & (col("next.accepted") == col("credited")))
        .filter(col("next.margin") <= col("amount"))
        .select("seq", col("next.seq").alias("next_seq"))
    )
