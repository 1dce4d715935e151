"""Test the Python kernels in isolation, with groups that span Arrow batch boundaries."""

import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from changeflow.operators import kernels
from tests.support import models
from tests.support.datasets import to_tuples


def run_kernel(kernel, column_names, rows, batch_size, **options):
    columns = {
        name: pa.array(values, "int64")
        for name, values in zip(column_names.split(), zip(*rows))
    }
    batches = pa.table(columns).to_batches(max_chunksize=batch_size)
    return pa.Table.from_batches(kernel(batches, **options))


@pytest.mark.parametrize("batch_size", [1, 100])
def test_balances_persist_across_batches_and_reset_between_groups(batch_size):
    max_cents = 10**18 - 1
    cases = [
        (
            (1, None, None, kernels.OPENING_BALANCE, None, 7, max_cents),
            (None, None, max_cents),
        ),
        ((1, None, None, kernels.OPENING_BALANCE, None, 8, 0), (None, None, 0)),
        ((1, None, 10, kernels.TRANSFER, 7, 8, 5), ("ok", max_cents, 5)),
        ((1, None, 10, kernels.TRANSFER, 7, 8, 5), (None, max_cents - 5, 5)),
        ((1, None, 11, kernels.OUTGOING_TRANSFER, 8, 9, 6), ("insufficient", 5, None)),
        ((1, None, 12, kernels.INCOMING_CREDIT, 9, 8, 1), ("ok", None, 6)),
        ((1, None, 13, kernels.TRANSFER, 8, 9, 6), ("no_destination", 6, None)),
        ((1, None, 14, kernels.OUTGOING_TRANSFER, 8, 9, 6), ("ok", 6, None)),
        ((2, None, 14, kernels.TRANSFER, 7, 8, 1), ("no_source", None, None)),
    ]
    entries, expected = zip(*cases)
    result = run_kernel(
        kernels.fold_balances, "book slice seq kind src dst cents", entries, batch_size
    )
    assert to_tuples(result.select(["status", "src_before", "dst_after"])) == list(
        expected
    )


@pytest.mark.parametrize("run_length", [7, 10_000])
def test_edge_contraction_preserves_connectivity(monkeypatch, run_length):
    monkeypatch.setattr(kernels, "EDGES_PER_CONTRACTION", run_length)
    rng, nodes = random.Random(4), range(-150, 150)
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(170)]
    contracted_edges = to_tuples(
        run_kernel(kernels.contract_edges, "low high", edges, batch_size=5, seed=0)
    )
    assert models.linked_groups(nodes, contracted_edges) == models.linked_groups(
        nodes, edges
    )


def test_kernels_unpickle_on_worker_without_package():
    kernel_funcs = [
        kernels.fold_balances,
        kernels.fold_ordered_inserts,
        kernels.contract_edges,
    ]
    script = "import pickle, sys; sys.modules['changeflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernel_funcs),
        check=True,
    )
