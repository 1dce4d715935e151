"""The four Python kernels that process streams of Arrow batches on executors.

Each kernel is inherently sequential and receives bounded, pre-partitioned input. This module has
no imports from the rest of the package and is pickled by value with the task, so it does not need
to be installed on executors.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Entry kinds for the account balance fold.
OPENING_BALANCE, TRANSFER, OUTGOING_TRANSFER, INCOMING_CREDIT = range(4)
# Entry kinds for the ordered insert fold.
KEY_TAKEN, BATCH_STOPPED, ATTEMPT = range(3)

# Transfer statuses.
ACCEPTED = "ok"
BAD_AMOUNT = "bad_amount"
NO_SOURCE = "no_source"
INSUFFICIENT = "insufficient"
NO_DESTINATION = "no_destination"

EDGES_PER_CONTRACTION = 2_000_000


def fold_balances(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Validate and apply transfers against running balances, in cents, per fold group and slice.

    Appends `status`, the source balance before the transfer (`src_before`) and the destination
    balance after it (`dst_after`). Opening balances and redelivered rows have a null status.
    """
    current_slice_key = None
    previous_seq = None
    balances = {}
    for batch in batches:
        entries = _iter_entries(batch, "seq", "kind", "src", "dst", "cents")
        results = []
        for slice_key, seq, kind, src, dst, cents in entries:
            if slice_key != current_slice_key:
                current_slice_key = slice_key
                previous_seq = None
                balances = {}
            status, src_before = None, balances.get(src)
            if kind == OPENING_BALANCE:
                balances[dst] = cents
            elif seq != previous_seq:
                status = _apply_transfer(balances, kind, src, dst, cents)
            previous_seq = seq
            results.append((status, src_before, balances.get(dst)))
        yield _append_columns(
            batch, results, status="string", src_before="int64", dst_after="int64"
        )


def _apply_transfer(
    balances: dict, kind: int, src: int | None, dst: int | None, cents: int | None
) -> str:
    """Apply the transfer if valid and return its status. Incoming credits are validated upstream."""
    if kind != INCOMING_CREDIT:
        if cents is None or cents <= 0:
            return BAD_AMOUNT
        if src not in balances:
            return NO_SOURCE
        if balances[src] is None or balances[src] < cents:
            return INSUFFICIENT
        if kind == TRANSFER and dst not in balances:
            return NO_DESTINATION
        balances[src] -= cents
    if balances.get(dst) is not None:
        balances[dst] += cents
    return ACCEPTED


def fold_shortfalls(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Accept each transfer whose source has enough prior net inflow to cover its `shortfall`.

    Net inflows are tracked per fold group and slice. Appends the `moves` flag. An entry with a
    null source carries forward its destination's net inflow from earlier slices.
    """
    current_slice_key = None
    net_inflows = defaultdict(int)
    for batch in batches:
        results = []
        for slice_key, src, dst, cents, shortfall in _iter_entries(
            batch, "src", "dst", "cents", "shortfall"
        ):
            if slice_key != current_slice_key:
                current_slice_key = slice_key
                net_inflows = defaultdict(int)
            is_accepted = src is None or net_inflows[src] >= shortfall
            if is_accepted:
                net_inflows[src] -= cents
                net_inflows[dst] += cents
            results.append((is_accepted,))
        yield _append_columns(batch, results, moves="bool")


def fold_ordered_inserts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Accept each insert attempt unless its key already exists or its batch has stopped.

    Appends `inserted`: true on success, false for the duplicate that stops its batch, else null.
    """
    current_slice_key = None
    existing_keys = set()
    stopped_batches = set()
    for batch in batches:
        results = []
        for slice_key, kind, batch_id, key in _iter_entries(
            batch, "kind", "batch_id", "key"
        ):
            if slice_key != current_slice_key:
                current_slice_key = slice_key
                existing_keys = set()
                stopped_batches = set()
            inserted = (
                key not in existing_keys
                if kind == ATTEMPT and batch_id not in stopped_batches
                else None
            )
            if kind == KEY_TAKEN or inserted:
                existing_keys.add(key)
            elif kind == BATCH_STOPPED or inserted is False:
                stopped_batches.add(batch_id)
            results.append((inserted,))
        yield _append_columns(batch, results, inserted="bool")


def _iter_entries(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Iterate over rows as tuples of the slice key (the first two columns) and the named values."""
    columns = [_to_list(batch.column(name)) for name in (0, 1, *names)]
    return zip(zip(*columns[:2]), *columns[2:])


def _to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Equivalent to `to_pylist`, but many times faster."""
    return column.to_pandas(integer_object_nulls=True).tolist()


def _append_columns(
    batch: pa.RecordBatch, rows: list[tuple], **column_types: str
) -> pa.RecordBatch:
    for index, (name, data_type) in enumerate(column_types.items()):
        batch = batch.append_column(
            name, pa.array([row[index] for row in rows], data_type)
        )
    return batch


def contract_edges(batches: Batches, seed: int) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, emitting one `(node, root)` row per node in each chunk."""
    edge_buffer, edge_count = [], 0
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_CONTRACTION:
            yield _local_roots(np.hstack(edge_buffer), seed)
            edge_buffer, edge_count = [], 0
    if edge_count:
        yield _local_roots(np.hstack(edge_buffer), seed)


def _local_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Root each connected component at its first node in a random order shared by all tasks."""
    multiplier = np.random.default_rng(seed).integers(
        2**63, dtype=np.uint64
    ) | np.uint64(1)
    endpoints = edges.ravel()
    _, first_indices, inverse = np.unique(
        endpoints.view(np.uint64) * multiplier, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    pairs = inverse.reshape(2, -1)
    root = np.arange(len(first_indices))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
