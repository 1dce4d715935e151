"""Settlement of transfer requests against running balances.

A transfer is accepted only if its source has sufficient funds at that point, so each result depends
on the earlier ones. Ledgers are folded in parallel (see `folding`). A ledger too large for one task
is split into connected components of accounts. A component that is still too large is folded in
sequential slices that carry balances forward, provided there are few slices. Otherwise, balance
bounds resolve as many requests as possible in parallel (see `balance_bounds`), and only the
uncertain requests are folded.

`accounts` has `acc_id`, `ledger_id` and `balance`. `transfers` is a log with `seq`, `ts`,
`ledger_id`, `src_acc`, `dst_acc` and `amount`. The output has one row per request and adds:

- `status`: the first match among `bad_amount` (null or not positive), `no_source`,
  `insufficient` (balance null or below the amount) and `no_destination`, otherwise `ok`;
- `source_balance`: the source balance just before the request;
- `destination_balance`: the destination balance just after an accepted transfer within one fold
  group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when, zeroifnull

from changeflow.functions.numbers import from_cents, to_cents
from changeflow.functions.predicates import all_not_null
from changeflow.operators.balance_bounds import (
    IS_APPLIED,
    decide_by_bounds,
    filter_undecided,
    compute_shortfalls,
    with_exact_balances,
)
from changeflow.operators.components import connected_components
from changeflow.operators.folding import FOLD_GROUP, SLICE_KEYS, fold_cells, fold_slices
from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.operators.kernels import (
    ACCEPTED,
    BAD_AMOUNT,
    INCOMING_CREDIT,
    NO_SOURCE,
    OPENING_BALANCE,
    OUTGOING_TRANSFER,
    TRANSFER,
    fold_balances,
    fold_shortfalls,
)
from changeflow.operators.slicing import (
    COARSE,
    SLICE,
    find_slice_boundaries,
    min_slice_rows,
)
from changeflow.sources.scratch import materialize

# Computing bounds costs many times more than a fold, but is distributed across all tasks. It is
# only worthwhile when a long chain of sequential slices would leave the cluster idle.
MAX_SERIAL_SLICES_SETTING = "spark.changeflow.maxSerialSlices"
DEFAULT_MAX_SERIAL_SLICES = 64

# Above this fraction of uncertain requests, folding all requests is cheaper than folding only the
# uncertain ones and then recomputing the balances.
MAX_UNCERTAIN_SHARE = 0.8


def screen_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Accept or reject each transfer within its ledger. Accounts in other ledgers count as unknown.

    Requires one shuffle and no join unless a ledger has to be split.
    """
    ledger = col("ledger_id")
    requests = request_entries(transfers.withColumn(FOLD_GROUP, ledger), TRANSFER)
    return settle_fold_groups(
        union_by_name(
            [opening_entries(accounts.withColumn(FOLD_GROUP, ledger)), requests]
        )
    )


def opening_entries(accounts: DataFrame) -> DataFrame:
    """Build an opening balance entry for each account in a fold group."""
    return accounts.select(
        FOLD_GROUP,
        lit(OPENING_BALANCE).alias("kind"),
        col("acc_id").alias("dst"),
        to_cents(col("balance")).alias("cents"),
    )


def request_entries(transfers: DataFrame, kind: Column | int) -> DataFrame:
    """Build request entries from transfers already assigned to fold groups."""
    return transfers.select(
        FOLD_GROUP,
        lit(kind).alias("kind"),
        col("src_acc").alias("src"),
        col("dst_acc").alias("dst"),
        to_cents(col("amount")).alias("cents"),
        "seq",
        "ts",
        "ledger_id",
    )


def settle_fold_groups(entries: DataFrame) -> DataFrame:
    """Return the settlement result for each request entry. Every entry is folded at most once."""
    boundaries = find_slice_boundaries(entries, [FOLD_GROUP], ["seq"], COARSE)
    if boundaries is None:
        return _select_results(_fold(entries))
    regular, skewed = boundaries.split(entries)
    missing_source, grouped = _group_accounts(skewed.drop(SLICE))
    return _select_results(
        union_by_name([_fold(regular), missing_source, _fold_groups(grouped)])
    )


def _group_accounts(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return rejected requests with no source, and the rest regrouped by connected component."""
    kind, cents = col("kind"), col("cents")
    accounts = entries.filter(kind == OPENING_BALANCE).select(FOLD_GROUP, "dst")
    owning_account = when(kind.isin(OPENING_BALANCE, INCOMING_CREDIT), col("dst"))
    entries = entries.withColumn("holder", owning_account.otherwise(col("src")))
    matched, missing_source = (
        join_null_safe(
            entries, accounts.toDF(FOLD_GROUP, "holder"), [FOLD_GROUP, "holder"], how
        )
        for how in ("left_semi", "left_anti")
    )
    edges = join_null_safe(
        matched.filter((kind == TRANSFER) & (cents > 0)),
        accounts,
        [FOLD_GROUP, "dst"],
        "semi",
    )
    components = connected_components(edges, "src", "dst").toDF("holder", "group")
    grouped = join_null_safe(matched, components, ["holder"]).withColumn(
        FOLD_GROUP, coalesce("group", "holder")
    )
    status = when(cents > 0, NO_SOURCE).otherwise(BAD_AMOUNT)
    return missing_source.withColumn("status", status), materialize(
        grouped.drop("holder", "group")
    )


def _fold_groups(entries: DataFrame) -> DataFrame:
    boundaries = find_slice_boundaries(entries, [FOLD_GROUP], ["seq"], COARSE)
    if boundaries is None:
        return _fold(entries)
    unsliced, sliced = boundaries.split(entries)
    max_slices = entries.sparkSession.conf.get(
        MAX_SERIAL_SLICES_SETTING, str(DEFAULT_MAX_SERIAL_SLICES)
    )
    settle = (
        _fold_all_slices
        if boundaries.most_cuts < int(max_slices)
        else _settle_by_bounds
    )
    return union_by_name([_fold(unsliced), settle(sliced)])


def _settle_by_bounds(sliced: DataFrame) -> DataFrame:
    bounded = decide_by_bounds(
        sliced.drop(SLICE), 2 * min_slice_rows(sliced.sparkSession, COARSE)
    )
    if (
        filter_undecided(bounded).count()
        > MAX_UNCERTAIN_SHARE * bounded.filter(all_not_null("seq")).count()
    ):
        return _fold_all_slices(sliced)
    return with_exact_balances(
        bounded, _replay_uncertain(materialize(compute_shortfalls(bounded)))
    )


def _replay_uncertain(requests: DataFrame) -> DataFrame:
    """Replay uncertain requests and add `IS_APPLIED`.

    Only uncertain requests form edges here, so a hub account known to have sufficient funds does
    not merge components.
    """
    if find_slice_boundaries(requests, [FOLD_GROUP], ["seq"], COARSE) is None:
        return _fold_uncertain(requests)
    payers = requests.groupBy(col("src").alias("dst")).agg(
        F.max("seq").alias("last_doubt")
    )
    dependent_payee = when(col("seq") < col("last_doubt"), col("dst"))
    requests = materialize(
        join_null_safe(requests, payers, ["dst"]).withColumn("dst", dependent_payee)
    )
    components = connected_components(
        requests.filter(all_not_null("dst")), "src", "dst"
    ).toDF("src", "group")
    grouped = join_null_safe(requests, components, ["src"]).withColumn(
        FOLD_GROUP, coalesce("group", "src")
    )
    grouped = materialize(grouped.drop("last_doubt", "group"))

    boundaries = find_slice_boundaries(grouped, [FOLD_GROUP], ["seq"], COARSE)
    if boundaries is None:
        return _fold_uncertain(grouped)
    unsliced, sliced = boundaries.split(grouped)
    account_refs = _referenced_accounts(sliced).filter(all_not_null("dst"))
    return union_by_name(
        [
            _fold_uncertain(unsliced),
            fold_slices(sliced, account_refs, _fold_uncertain, _balance_deltas),
        ]
    )


def _fold_uncertain(requests: DataFrame) -> DataFrame:
    return fold_cells(requests, fold_shortfalls, f"{IS_APPLIED} boolean")


def _balance_deltas(folded: DataFrame) -> DataFrame:
    """Return each account's net change from uncertain requests so far, as later-slice entries."""
    applied = folded.filter(IS_APPLIED)
    cents = col("cents").cast("decimal(20,0)")
    movements = union_by_name(
        [
            applied.select(
                FOLD_GROUP, col("src").alias("dst"), (-cents).alias("cents")
            ),
            applied.select(FOLD_GROUP, "dst", cents.alias("cents")),
        ]
    )
    by_account = movements.filter(all_not_null("dst")).groupBy(FOLD_GROUP, "dst")
    return by_account.agg(F.sum("cents").cast("bigint").alias("cents"))


def _referenced_accounts(requests: DataFrame) -> DataFrame:
    return requests.select(*SLICE_KEYS, explode(array("src", "dst")).alias("dst"))


def _fold_all_slices(sliced: DataFrame) -> DataFrame:
    is_opening = col("kind") == OPENING_BALANCE
    requests = sliced.filter(~is_opening)
    account_refs = _referenced_accounts(requests)
    first_slices = account_refs.groupBy(FOLD_GROUP, "dst").agg(
        F.min(SLICE).alias(SLICE)
    )
    opening_balances = (
        sliced.filter(is_opening).drop(SLICE).join(first_slices, [FOLD_GROUP, "dst"])
    )
    return fold_slices(
        union_by_name([requests, opening_balances]),
        account_refs,
        _fold,
        _closing_balances,
    )


def _fold(entries: DataFrame) -> DataFrame:
    return fold_cells(
        entries, fold_balances, "status string, src_before bigint, dst_after bigint"
    )


def _closing_balances(folded: DataFrame) -> DataFrame:
    """Compute each account's closing balance as the opening entry for a later slice."""
    kind = col("kind")
    cents = col("cents")
    is_accepted = col("status") == ACCEPTED
    debits = folded.filter(is_accepted & (kind != INCOMING_CREDIT))
    credits = folded.filter(is_accepted & (kind != OUTGOING_TRANSFER))
    movements = union_by_name(
        [
            debits.select(
                FOLD_GROUP, col("src").alias("dst"), (-cents).alias("movement")
            ),
            credits.select(FOLD_GROUP, "dst", cents.alias("movement")),
        ]
    )
    closing_balance = F.max(cents) + zeroifnull(
        F.sum(col("movement").cast("decimal(20,0)"))
    )
    return (
        union_by_name([folded.filter(kind == OPENING_BALANCE), movements])
        .groupBy(FOLD_GROUP, "dst")
        .agg(F.max(kind).alias("kind"), closing_balance.cast("bigint").alias("cents"))
        .filter(all_not_null("kind"))
    )


def _select_results(folded: DataFrame) -> DataFrame:
    destination_balance = when(col("status") == ACCEPTED, from_cents(col("dst_after")))
    return folded.filter(
        all_not_null("status") & (col("kind") != INCOMING_CREDIT)
    ).select(
        "seq",
        "ts",
        "ledger_id",
        col("src").alias("src_acc"),
        col("dst").alias("dst_acc"),
        from_cents(col("cents")).alias("amount"),
        "status",
        from_cents(col("src_before")).alias("source_balance"),
        destination_balance.alias("destination_balance"),
    )
