"""Double-entry posting of transfers to accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from changeflow.functions.numbers import MONEY, MONEY_TOTAL, sum_money
from changeflow.functions.predicates import is_false_or_null
from changeflow.operators.components import connected_components
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.kernels import ACCEPTED, BAD_AMOUNT, NO_DESTINATION, NO_SOURCE
from changeflow.operators.logs import deduplicate_log


def validate_postings(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Validate each transfer's amount and accounts and add a `status`. Balances are not checked."""
    enriched = deduplicate_log(transfers)
    for side in ("src", "dst"):
        account_ledgers = accounts.select("acc_id", "ledger_id").toDF(
            f"{side}_acc", f"{side}_ledger"
        )
        enriched = join_null_safe(enriched, account_ledgers, [f"{side}_acc"])
    status = (
        when(is_false_or_null(col("amount") > 0), BAD_AMOUNT)
        .when(is_false_or_null(col("src_ledger") == col("ledger_id")), NO_SOURCE)
        .when(is_false_or_null(col("dst_ledger") == col("ledger_id")), NO_DESTINATION)
        .otherwise(ACCEPTED)
    )
    return enriched.select(*transfers.columns, status.alias("status"))


def filter_accepted(results: DataFrame) -> DataFrame:
    return results.filter(col("status") == ACCEPTED)


def filter_rejected(results: DataFrame) -> DataFrame:
    return results.filter(col("status") != ACCEPTED)


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode transfers into debit and credit rows, adding `leg`, `acc_id` and `signed_amount`."""
    legs = [
        struct(
            lit(leg).alias("leg"),
            col(acc).alias("acc_id"),
            amount.alias("signed_amount"),
        )
        for leg, acc, amount in [
            ("debit", "src_acc", -col("amount")),
            ("credit", "dst_acc", col("amount")),
        ]
    ]
    return transfers.select("*", inline(array(*legs)))


def post_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Post all given transfers to their accounts.

    Adds to each account the transfer counts `sent` and `received`, the totals `debits` and
    `credits`, and the `closing_balance`. A null balance stays null.
    """
    is_debit = col("leg") == "debit"
    totals = (
        explode_legs(transfers)
        .groupBy("acc_id")
        .agg(
            count_if(is_debit).alias("sent"),
            count_if(~is_debit).alias("received"),
            F.sum(when(is_debit, col("amount"))).alias("debits"),
            F.sum(when(~is_debit, col("amount"))).alias("credits"),
        )
    )
    debits = sum_money(col("debits"))
    credits = sum_money(col("credits"))
    return accounts.join(totals, "acc_id", "left").select(
        *accounts.columns,
        zeroifnull("sent").alias("sent"),
        zeroifnull("received").alias("received"),
        debits.alias("debits"),
        credits.alias("credits"),
        (col("balance") - debits + credits).cast(MONEY_TOTAL).alias("closing_balance"),
    )


def closing_accounts(posted: DataFrame) -> DataFrame:
    """Build the next accounts snapshot from the output of `post_transfers`."""
    updated = posted.withColumn("balance", col("closing_balance").cast(MONEY))
    return updated.drop("sent", "received", "debits", "credits", "closing_balance")


def statement_lines(results: DataFrame) -> DataFrame:
    """Return the legs of accepted transfers, each with the resulting account balance."""
    balance_after = when(
        col("leg") == "debit", col("source_balance") - col("amount")
    ).otherwise(col("destination_balance"))
    return explode_legs(filter_accepted(results)).select(
        "seq",
        "leg",
        "ts",
        "acc_id",
        "signed_amount",
        balance_after.cast(MONEY).alias("balance_after"),
    )


def control_totals(accounts: DataFrame, results: DataFrame) -> DataFrame:
    """Compute per-ledger account and request counts, the amount `moved`, and balance totals."""
    is_accepted = col("status") == ACCEPTED
    accepted_amount = when(is_accepted, col("amount"))
    totals = (
        union_by_name([accounts, results])
        .groupBy("ledger_id")
        .agg(
            count("acc_id").alias("accounts"),
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("refused"),
            sum_money(F.sum(accepted_amount)).alias("moved"),
            sum_money(F.sum("balance")).alias("opening_total"),
            sum_money(
                F.sum(when(isnull("destination_balance"), accepted_amount))
            ).alias("unbooked"),
        )
    )
    closing_total = col("opening_total") - col("unbooked")
    return totals.withColumn("closing_total", closing_total.cast(MONEY_TOTAL))


def group_linked_accounts(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Group accounts by connected component of the transfer graph, keyed by smallest account ID."""
    edges = transfers.filter(col("src_acc") != col("dst_acc")).select(
        "src_acc", "dst_acc"
    )
    for endpoint in edges.columns:
        edges = join_null_safe(
            edges,
            accounts.select(col("acc_id").alias(endpoint)),
            [endpoint],
            "left_semi",
        )
    components = connected_components(edges, "src_acc", "dst_acc").toDF(
        "acc_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("acc_id").alias("group_id"), count("*").alias("group_size")
    )
    return accounts.join(
        join_null_safe(components, groups, ["component"]), "acc_id", "left"
    ).select(
        "acc_id",
        coalesce("group_id", "acc_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
