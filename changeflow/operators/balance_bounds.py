"""Decide transfers from bounds on their source account balances, without replaying them.

Prefix sums over an account's history bound its balance before each request, whatever the outcome
of the undecided requests. A request at or below the lower bound has sufficient funds, and one
above the upper bound does not. Every decision tightens the bounds for the next pass. Prefix sums
can be partitioned anywhere, so even a hot account's history is distributed across all tasks.

The input is deduplicated `settlement` entries, with an opening entry for every request's source.
`IS_APPLIED` indicates whether an entry changes any balance, and is null while undecided.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from changeflow.functions.predicates import is_false_or_null, holds
from changeflow.operators.folding import FOLD_GROUP
from changeflow.operators.kernels import (
    ACCEPTED,
    BAD_AMOUNT,
    INCOMING_CREDIT,
    INSUFFICIENT,
    NO_DESTINATION,
    OPENING_BALANCE,
    TRANSFER,
)
from changeflow.operators.timeline import Timeline, largest, total
from changeflow.sources.scratch import ScratchTable, materialize, scratch_scope

IS_APPLIED = "moves"

# Minimum fraction of undecided requests that a pass must resolve for another to run. This keeps
# the number of passes at most logarithmic in the number of requests.
MIN_PROGRESS = 1 / 3

_ACCOUNT = "_account"
_IS_DEBIT = "_is_debit"
_HAS_PAYEE = "_has_payee"


def decide_by_bounds(entries: DataFrame, max_undecided: int = 0) -> DataFrame:
    """Add `IS_APPLIED`, iterating until at most `max_undecided` nulls remain or progress stalls."""
    spark = entries.sparkSession
    entries_table = ScratchTable(spark)
    entries = entries_table.replace(
        _decide_trivial_entries(_widen_to_avoid_overflow(entries))
    )
    remaining = filter_undecided(entries).count()
    while True:
        with scratch_scope(spark):
            entries = entries_table.replace(_tighten_bounds(entries))
        prev_remaining = remaining
        remaining = filter_undecided(entries).count()
        if (
            remaining <= max_undecided
            or prev_remaining - remaining < MIN_PROGRESS * prev_remaining
        ):
            return entries


def filter_undecided(entries: DataFrame) -> DataFrame:
    """Return the undecided requests, which require a replay."""
    return entries.filter(isnull(IS_APPLIED))


def compute_shortfalls(entries: DataFrame) -> DataFrame:
    """Return the undecided requests with their `shortfall` against the confirmed source balance.

    A request has sufficient funds if and only if its source's net inflow from earlier undecided
    requests covers the shortfall, so a replay needs only these rows.
    """
    cents = col("cents").cast("bigint")
    shortfall = (col("cents") - col("_certain")).cast("bigint").alias("shortfall")
    legs = (
        _build_account_timeline(entries)
        .look_back(_certain=total(_confirmed_balance_change()))
        .rows()
    )
    return filter_undecided(legs.filter(_IS_DEBIT)).select(
        FOLD_GROUP, "seq", "src", "dst", cents, shortfall
    )


def with_exact_balances(entries: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the requests with `status`, `src_before` and `dst_after`, matching a sequential fold.

    `replayed` has `seq` and `IS_APPLIED` for each previously undecided request.
    """
    outcomes = replayed.select("seq", col(IS_APPLIED).alias("_replayed"))
    decided = entries.join(outcomes, "seq", "left")
    decided = decided.withColumn(IS_APPLIED, coalesce(IS_APPLIED, "_replayed")).drop(
        "_replayed"
    )

    is_debit, cents = col(_IS_DEBIT), col("cents")
    balance_before = when(isnotnull("_opening"), col("_certain"))
    balance_after = balance_before + when(col(IS_APPLIED), cents).otherwise(0)
    status = (
        when(is_false_or_null(cents > 0), BAD_AMOUNT)
        .when(is_false_or_null(col("src_before") >= cents), INSUFFICIENT)
        .when(_lacks_payee(), NO_DESTINATION)
        .otherwise(ACCEPTED)
    )
    return (
        _build_account_timeline(materialize(decided))
        .look_back(
            _opening=largest(_opening_balance()),
            _certain=total(_confirmed_balance_change()),
        )
        .rows()
        .filter(_is_request())
        .groupBy(*decided.columns)
        .agg(
            F.max(when(is_debit, balance_before).cast("bigint")).alias("src_before"),
            F.max(when(~is_debit, balance_after).cast("bigint")).alias("dst_after"),
        )
        .withColumns({"status": status, "cents": cents.cast("bigint")})
        .drop(IS_APPLIED, _HAS_PAYEE)
    )


def _widen_to_avoid_overflow(entries: DataFrame) -> DataFrame:
    """Cast `cents` to decimal, which is slower, only if an integer sum could overflow."""
    decimal_cents = col("cents").cast("decimal(19,0)")
    turnover = entries.agg(F.sum(F.abs(decimal_cents))).first()[0] or 0
    return entries if turnover < 2**60 else entries.withColumn("cents", decimal_cents)


def _decide_trivial_entries(entries: DataFrame) -> DataFrame:
    """Set `IS_APPLIED` for unconditional credits and requests that are no-ops at any balance."""
    payees = entries.filter(col("kind") == OPENING_BALANCE).select(FOLD_GROUP, "dst")
    is_noop = (
        is_false_or_null(col("cents") > 0)
        | _lacks_payee()
        | holds(col("src") == col("dst"))
    )
    return (
        entries.join(
            payees.withColumn(_HAS_PAYEE, lit(True)), [FOLD_GROUP, "dst"], "left"
        )
        .fillna({_HAS_PAYEE: False})
        .withColumn(IS_APPLIED, when(~_is_request(), True).when(is_noop, False))
    )


def _tighten_bounds(entries: DataFrame) -> DataFrame:
    """Run one pass with a single shuffle by account, rebuilding each entry from its first leg.

    Both bounds initially assume that all undecided debits were paid. The lower bound excludes
    undecided credits and the upper bound includes them. Each is then raised by the largest
    adjustment that an earlier undecided debit implies: if paid, it cannot have overdrawn the
    account, and if rejected, the balance was below its amount. This keeps uncertainty from
    accumulating.
    """
    is_debit = col(_IS_DEBIT)
    is_undecided = isnull(IS_APPLIED)
    amount = col("cents")
    confirmed = col("_certain")
    is_undecided_debit = is_undecided & is_debit
    max_balance = confirmed + col("_may_get")
    base_lower = confirmed - col("_may_pay")
    base_upper = max_balance - col("_may_pay")
    min_after = least("_opening", lit(0))
    max_if_rejected = least(amount - 1, max_balance)
    legs = (
        _build_account_timeline(entries)
        .look_back(
            _opening=largest(_opening_balance()),
            _certain=total(_confirmed_balance_change()),
            _may_pay=total(when(is_undecided_debit, amount)),
            _may_get=total(when(is_undecided & ~is_debit, amount)),
        )
        .look_back(
            _low_lift=largest(
                when(is_undecided_debit, min_after - (base_lower - amount))
            ),
            _high_lift=largest(
                when(is_undecided_debit, max_if_rejected - (base_upper - amount))
            ),
        )
        .rows()
    )
    lower = base_lower + greatest("_low_lift", lit(0))
    upper = base_upper + greatest("_high_lift", lit(0))
    has_funds = when(isnull("_opening") | (upper < amount), False).when(
        lower >= amount, True
    )
    first_legs = legs.filter(is_debit | ~_is_request())
    return first_legs.withColumn(IS_APPLIED, coalesce(IS_APPLIED, has_funds)).select(
        *entries.columns
    )


def _build_account_timeline(entries: DataFrame) -> Timeline:
    """Build an ordered timeline of opening entry, debits and credits per fold group and account."""
    is_debit = col(_IS_DEBIT)
    legs = (
        entries.withColumn(_IS_DEBIT, explode(lit([True, False])))
        .filter(when(is_debit, _is_request()).otherwise(col(_HAS_PAYEE)))
        .withColumn(_ACCOUNT, when(is_debit, col("src")).otherwise(col("dst")))
    )
    return Timeline.of(legs, [FOLD_GROUP, _ACCOUNT], ["seq", _IS_DEBIT])


def _is_request() -> Column:
    return ~col("kind").isin(OPENING_BALANCE, INCOMING_CREDIT)


def _lacks_payee() -> Column:
    return (col("kind") == TRANSFER) & ~col(_HAS_PAYEE)


def _opening_balance() -> Column:
    return when(col("kind") == OPENING_BALANCE, col("cents"))


def _confirmed_balance_change() -> Column:
    return when(
        col(IS_APPLIED), when(col(_IS_DEBIT), -col("cents")).otherwise(col("cents"))
    )
