"""Test sessions, transactions, transfers and insert batches on inputs with known results."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from changeflow.operators import (
    clearing,
    ordered_inserts,
    sessions,
    settlement,
    transactions,
)
from changeflow.operators.folding import FOLD_GROUP, SLICE_KEYS, fold_cells
from changeflow.operators.ordered_inserts import screen_ordered_inserts
from changeflow.operators.slicing import (
    COARSE,
    MIN_SLICE_ROWS_SETTING,
    find_slice_boundaries,
)
from changeflow.plans.transfers import screen_transfers, settle_across_ledgers
from changeflow.sources.tables import SCHEMAS
from tests.support import models
from tests.support.datasets import assert_rows

NOON = datetime(2025, 3, 3, 12)


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def events(table):
    def build(*rows):
        event_rows = [
            (seq, timestamp_at(second), "ANA", event)
            for seq, (second, event) in enumerate(rows)
        ]
        return table(
            "seq bigint, ts timestamp_ntz, actor string, event string", event_rows
        )

    return build


def test_logoff_closes_all_open_sessions_with_latest_session_duration(events):
    log = events(
        (0, "LOGOFF"), (10, "LOGON"), (60, "LOGON"), (160, "LOGOFF"), (160, "LOGON")
    )
    assert_rows(
        sessions.session_durations(log).select(
            "seq", "logoff_time", "duration_minutes"
        ),
        [
            (1, timestamp_at(160), Decimal("1.67")),
            (2, timestamp_at(160), Decimal("1.67")),
            (4, None, None),
        ],
    )


def test_burst_gap_is_inclusive_for_failures_and_logons(events):
    failures = [(second, "FAIL") for second in (599, 1_199, 1_199, 1_800, 2_400)]
    log = events(*failures, (1_799, "LOGON"), (2_399, "LOGON"), (3_001, "LOGON"))
    assert_rows(
        sessions.failure_bursts(log, col("event") == "FAIL", gap=600, min_attempts=2),
        [
            ("ANA", timestamp_at(599), timestamp_at(1_199), 3, True),
            ("ANA", timestamp_at(1_800), timestamp_at(2_400), 2, False),
        ],
    )


SCRIPTS = {
    "DML COMMIT DML ROLLBACK DML": "committed rolled_back open",
    "DML SAVEPOINT:a DML ROLLBACK_TO:a DML COMMIT": "committed undone committed",
    "SAVEPOINT:a DML SAVEPOINT:a DML ROLLBACK_TO:a COMMIT": "committed undone",
    "SAVEPOINT:a DML SAVEPOINT:b ROLLBACK_TO:a DML ROLLBACK_TO:b ROLLBACK": "undone undone",
    "SAVEPOINT:a COMMIT DML ROLLBACK_TO:a COMMIT": "committed",
    "SAVEPOINT:a SAVEPOINT DML ROLLBACK_TO:A ROLLBACK_TO COMMIT": "committed",
    "DML AUTOCOMMIT_ON DML ROLLBACK AUTOCOMMIT_OFF DML": "committed committed open",
    "DML AUTOCOMMIT_ON ROLLBACK": "rolled_back",
}


def test_interleaved_sessions_are_resolved_independently(table):
    rows = [
        (
            100 * step + session_id,
            session_id,
            NOON,
            statement.partition(":")[0],
            statement.partition(":")[2] or None,
        )
        for session_id, script in enumerate(SCRIPTS)
        for step, statement in enumerate(script.split())
    ]
    log = table(
        "seq bigint, session_id bigint, ts timestamp_ntz, kind string, savepoint_name string",
        rows,
    )
    changes = transactions.resolve_changes(log).orderBy("seq").collect()
    assert SCRIPTS == {
        script: " ".join(
            change.status for change in changes if change.session_id == session_id
        )
        for session_id, script in enumerate(SCRIPTS)
    }


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the request count of each slice passed to `fold_cells`, keyed by calling module."""
    sizes = {settlement: [], ordered_inserts: []}

    def spy_fold_cells(module, entries, *args):
        slices = entries.filter("seq IS NOT NULL").groupBy(
            *set(SLICE_KEYS) & set(entries.columns)
        )
        sizes[module] += [row["count"] for row in slices.count().collect()]
        return fold_cells(entries, *args)

    for module in sizes:
        monkeypatch.setattr(module, "fold_cells", partial(spy_fold_cells, module))
    return sizes


def account(key, ledger_id, balance):
    return {"acc_id": key, "ledger_id": ledger_id, "balance": Decimal(balance)}


def make_transfer_request(seq, ledger_id, source, payee, amount):
    account_ids = {"src_acc": source, "dst_acc": payee}
    return {
        "seq": seq,
        "ts": NOON,
        "ledger_id": ledger_id,
        **account_ids,
        "amount": Decimal(amount),
    }


def make_transfer_chain(table, length, first_balance, ledger_of):
    """Build a chain where each account transfers 1000 to the next and only the first is funded."""
    balances = [Decimal(first_balance)] + [Decimal(0)] * length
    accounts = [(n, ledger_of(n), balance) for n, balance in enumerate(balances)]
    transfers = [
        (n, NOON, ledger_of(n), n, n + 1, Decimal(1_000)) for n in range(length)
    ]
    return table(SCHEMAS["accounts"], accounts), table(SCHEMAS["transfers"], transfers)


@pytest.mark.parametrize(
    ("balance", "status"), [("1000.00", "ok"), ("999.99", "insufficient")]
)
def test_one_cent_difference_propagates_through_cross_ledger_chain(
    table, balance, status
):
    result_df = clearing.screen_across_ledgers(
        *make_transfer_chain(table, 500, balance, ledger_of=lambda n: n)
    )
    assert_rows(result_df.groupBy("status").count(), [(status, 500)])


def test_rejects_huge_cross_ledger_transfers_with_insufficient_funds(table):
    accounts = table(SCHEMAS["accounts"], [(1, 1, Decimal(5)), (2, 2, Decimal(5))])
    requests = [
        (seq, NOON, 1, 1, 2, Decimal("9999999999999999.99")) for seq in range(12)
    ]
    transfers = table(
        SCHEMAS["transfers"], [*requests, (12, NOON, 2, 2, 1, Decimal(6))]
    )
    result_df = clearing.screen_across_ledgers(accounts, transfers)
    assert_rows(
        result_df.groupBy("status", "source_balance").count(), [("insufficient", 5, 13)]
    )


def test_merges_only_chain_ledgers_in_highly_connected_graph(
    spark, make_dataset, cell_sizes
):
    rng = random.Random(1)
    accounts = [account(key, key // 10, rng.randrange(3_000)) for key in range(2_000)]
    requests = []
    for seq in range(0, 16_000, 2):
        source = rng.randrange(2_000)
        payee_ledger = rng.randrange(200) if rng.random() < 0.05 else source // 10
        payee = 10 * payee_ledger + rng.randrange(10)
        requests.append(
            make_transfer_request(
                seq, source // 10, source, payee, rng.randrange(1, 1_500)
            )
        )
    accounts += [account(5_000 + n, 5 * n, 7_000 if n == 0 else 0) for n in range(21)]
    requests += [
        make_transfer_request(750 * n + 1, 5 * n, 5_000 + n, 5_001 + n, 7_000)
        for n in range(20)
    ]
    data = make_dataset(accounts=accounts, transfers=requests)

    reference_rows = models.settle_transfers(data, across_ledgers=True).verdicts
    expected = [(r.seq, r.status, r.source_balance) for r in reference_rows]
    assert_rows(settle_across_ledgers(spark, data.path), expected)
    sizes = cell_sizes[settlement]
    assert max(sizes) < 0.15 * len(requests) and sum(sizes) < 5 * len(requests)


def test_splits_ledger_with_ten_percent_of_rows_when_it_fills_two_slices(
    spark, configure
):
    configure({MIN_SLICE_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "200"})
    entries = spark.range(30_000).selectExpr(
        "id AS seq", f"if(id % 10 = 0, 0, id) AS {FOLD_GROUP}"
    )
    assert_rows(
        find_slice_boundaries(entries, [FOLD_GROUP], ["seq"], COARSE).cuts.select(
            FOLD_GROUP
        ),
        [(0,)],
    )


@pytest.mark.usefixtures("tiny_slices")
def test_splits_hot_ledger_into_connected_components(spark, make_dataset, cell_sizes):
    accounts = [account(key, 1, 25) for key in range(40)]
    requests = [
        make_transfer_request(seq, 1, seq % 40, seq % 40 ^ 1, seq % 37)
        for seq in range(200)
    ]
    requests += [
        make_transfer_request(200, 1, 99, 0, 5),
        make_transfer_request(201, 1, None, 0, 0),
        make_transfer_request(202, 1, 0, 99, 1),
    ]
    data = make_dataset(accounts=accounts, transfers=requests)
    expected = [
        (r.seq, 1, r.status, r.source_balance)
        for r in models.settle_transfers(data).verdicts
    ]
    assert_rows(screen_transfers(spark, data.path), expected)
    assert sorted(cell_sizes[settlement]) == [10] * 19 + [11]


@pytest.mark.usefixtures("tiny_slices")
def test_single_ledger_chain_spanning_slices_is_folded_once(table, cell_sizes):
    result_df = settlement.screen_transfers(
        *make_transfer_chain(table, 150, "1000.00", ledger_of=lambda n: 1)
    )
    assert_rows(
        result_df.groupBy("status", "source_balance").count(), [("ok", 1_000, 150)]
    )
    assert sum(cell_sizes[settlement]) == 150 and max(cell_sizes[settlement]) <= 50


def test_independent_batch_conflicts_are_folded_separately(table, cell_sizes):
    requests = table(
        "seq bigint, batch_id bigint, id bigint", [(n, n, n // 2) for n in range(40)]
    )
    result_df = screen_ordered_inserts(table("id bigint", []), requests, ["id"])
    expected = [(n, "duplicate" if n % 2 else "inserted") for n in range(40)]
    assert_rows(result_df.select("seq", "status"), expected)
    assert cell_sizes[ordered_inserts] == [2] * 20


@pytest.mark.usefixtures("tiny_slices")
def test_skipped_insert_leaves_key_available_for_next_batch(table):
    rows = [
        (2 * batch + step, batch, batch + step)
        for batch in range(80)
        for step in (0, 1)
    ]
    requests = table("seq bigint, batch_id bigint, id bigint", rows)
    status_cycle = ["inserted", "inserted", "duplicate", "skipped"]
    assert_rows(
        screen_ordered_inserts(table("id bigint", []), requests, ["id"]).select(
            "seq", "status"
        ),
        [(seq, status_cycle[seq % 4]) for seq in range(160)],
    )
