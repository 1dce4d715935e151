"""Test balance-bound screening of skewed ledgers against a sequential replay."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from changeflow.operators import clearing, settlement
from changeflow.operators.balance_bounds import decide_by_bounds
from changeflow.operators.folding import FOLD_GROUP, SLICE_KEYS, fold_cells
from changeflow.operators.joins import union_by_name
from changeflow.operators.kernels import TRANSFER, fold_balances, fold_shortfalls
from changeflow.sources.tables import SCHEMAS
from tests.support.datasets import assert_rows

NOON = datetime(2025, 3, 3, 12)
HUB, UNKNOWN = 0, -1
HUGE = Decimal("9999999999999999.99")


def replay_transfers(opening_balances, requests):
    """Yield each request's `seq`, status, source balance before and destination balance after."""
    balances = dict(opening_balances)
    for seq, (source, payee, amount) in enumerate(requests):
        source_balance = balances.get(source)
        if amount is None or amount <= 0:
            yield seq, "bad_amount", source_balance, None
        elif source not in balances:
            yield seq, "no_source", None, None
        elif source_balance is None or source_balance < amount:
            yield seq, "insufficient", source_balance, None
        elif payee not in balances:
            yield seq, "no_destination", source_balance, None
        else:
            balances[source] -= amount
            if balances[payee] is not None:
                balances[payee] += amount
            yield seq, "ok", source_balance, balances[payee]


def make_skewed_ledger(
    seed, hub_balance, excess=HUGE, num_accounts=80, num_requests=600
):
    """Generate a ledger with edge-case values where about 40% of requests involve the hub."""
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    def sample_account():
        account_id = HUB if rng.random() < 0.22 else rng.randrange(num_accounts)
        return maybe_edge_case(account_id, None, UNKNOWN)

    balances = {
        key: maybe_edge_case(rng.randrange(60), None, -20)
        for key in range(num_accounts)
    }
    amounts = (
        maybe_edge_case(rng.randrange(1, 30), None, 0, -5, excess, excess)
        for _ in range(num_requests)
    )
    return {**balances, HUB: hub_balance}, [
        (sample_account(), sample_account(), amount) for amount in amounts
    ]


@pytest.fixture
def tables(table):
    """Return a factory for `accounts` and `transfers` that duplicates every tenth request."""

    def to_decimal(amount):
        return None if amount is None else Decimal(amount)

    def build(opening_balances, requests, ledger_of=lambda key: 1):
        accounts = [
            (key, ledger_of(key), to_decimal(balance))
            for key, balance in opening_balances.items()
        ]
        log = [
            (n, NOON, 1, *account_ids, to_decimal(amount))
            for n, (*account_ids, amount) in enumerate(requests)
        ]
        return table(SCHEMAS["accounts"], accounts), table(
            SCHEMAS["transfers"], log + log[::10]
        )

    return build


@pytest.fixture
def folded(monkeypatch):
    """Record the request count of each slice passed to `fold_cells`, keyed by kernel."""
    sizes = {fold_balances: [], fold_shortfalls: []}

    def spy_fold_cells(entries, kernel, added_columns):
        slices = entries.filter("seq IS NOT NULL").groupBy(
            *set(SLICE_KEYS) & set(entries.columns)
        )
        sizes[kernel] += [row["count"] for row in slices.count().collect()]
        return fold_cells(entries, kernel, added_columns)

    monkeypatch.setattr(settlement, "fold_cells", spy_fold_cells)
    return sizes


@pytest.fixture
def long_chains(tiny_slices, configure):
    """Lower the serial slice limit so that every chain of slices is too long to fold."""
    configure({settlement.MAX_SERIAL_SLICES_SETTING: "1"})


def assert_matches_replay(result_df, ledger):
    actual_df = result_df.select(
        "seq", "status", "source_balance", "destination_balance"
    )
    assert_rows(actual_df, list(replay_transfers(*ledger)))


def run_bounds_check(accounts, transfers):
    entries = union_by_name(
        [
            settlement.opening_entries(accounts.withColumn(FOLD_GROUP, lit(1))),
            settlement.request_entries(
                transfers.distinct().withColumn(FOLD_GROUP, lit(1)), TRANSFER
            ),
        ]
    )
    return dict(
        decide_by_bounds(entries)
        .filter("seq IS NOT NULL")
        .select("seq", "moves")
        .collect()
    )


@pytest.mark.parametrize("hub_balance", [100_000, 40, -300, None])
def test_bounds_are_consistent_with_replay(tables, hub_balance):
    balances, requests = make_skewed_ledger(seed=1, hub_balance=hub_balance)
    decisions = run_bounds_check(*tables(balances, requests))
    for (seq, status, *_), (source, payee, _) in zip(
        replay_transfers(balances, requests), requests
    ):
        assert decisions[seq] in (None, status == "ok" and source != payee)
    assert list(decisions.values()).count(None) < len(requests) / 2


def test_large_credit_resolves_next_request_despite_uncertain_balance(tables):
    debits = [(1, 3, 10)] * 50
    decisions = run_bounds_check(
        *tables({1: 15, 2: 100, 3: 0}, [*debits, (2, 1, 100), (1, 3, 100)])
    )
    assert decisions[len(debits) + 1] is True


@pytest.mark.usefixtures("long_chains")
def test_skips_fold_when_bounds_resolve_all_requests(tables, folded):
    payouts = [(HUB, n % 20 + 1, HUGE if n % 10 == 0 else 5) for n in range(300)]
    ledger = dict.fromkeys(range(21), 0) | {HUB: 2_000}, sorted(
        payouts, key=lambda r: r[2]
    )
    assert_matches_replay(settlement.screen_transfers(*tables(*ledger)), ledger)
    assert not folded[fold_balances] and not folded[fold_shortfalls]


@pytest.mark.usefixtures("long_chains")
@pytest.mark.parametrize(("hub_balance", "excess"), [(100_000, HUGE), (40, 10**7)])
def test_folds_only_unresolved_requests_in_skewed_ledger(
    tables, folded, hub_balance, excess
):
    ledger = make_skewed_ledger(seed=2, hub_balance=hub_balance, excess=excess)
    assert_matches_replay(settlement.screen_transfers(*tables(*ledger)), ledger)
    assert not folded[fold_balances]
    assert 0 < sum(folded[fold_shortfalls]) < 0.6 * len(ledger[1])


@pytest.mark.usefixtures("long_chains")
def test_folds_customers_independently_when_hub_has_sufficient_funds(tables, folded):
    customers = range(1, 41)
    wages = [(HUB, key, 20) for key in customers] * 5
    purchases = [
        (key, HUB, price) for price in (70, 60, 50, 25, 20, 9, 4) for key in customers
    ]
    ledger = dict.fromkeys(customers, 0) | {HUB: 100_000}, wages + purchases
    assert_matches_replay(settlement.screen_transfers(*tables(*ledger)), ledger)
    assert len(folded[fold_shortfalls]) == len(customers)


@pytest.mark.usefixtures("long_chains")
def test_falls_back_to_full_fold_when_bounds_cannot_shorten_chain(tables, folded):
    ledger = dict.fromkeys(range(151), 0) | {0: 1_000}, [
        (n, n + 1, 1_000) for n in range(150)
    ]
    assert_matches_replay(settlement.screen_transfers(*tables(*ledger)), ledger)
    assert sum(folded[fold_balances]) == 150 and not folded[fold_shortfalls]


@pytest.mark.usefixtures("long_chains")
def test_bounds_include_cross_ledger_credits(tables, folded):
    payouts = [(HUB, n % 20 + 1, 5) for n in range(200)]
    requests = [(99, HUB, 900), (HUB, 98, 7), *payouts]
    ledger = dict.fromkeys([*range(21), 98], 0) | {99: 900}, requests
    inputs = tables(*ledger, ledger_of=lambda key: max(key, 50))
    result_df = clearing.screen_across_ledgers(*inputs).select(
        "seq", "status", "source_balance"
    )
    assert_rows(result_df, [row[:3] for row in replay_transfers(*ledger)])
    # Only the two small ledgers are folded: one has a credit, the other a duplicated request.
    assert set(folded[fold_balances]) == {1, 2}
