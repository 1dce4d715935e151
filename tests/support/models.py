"""Row-by-row reference models of order-dependent jobs. Easy to verify, too slow for real data."""

import json
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby
from types import SimpleNamespace

from tests.support.datasets import Dataset

COLLECTION_TYPES = {
    "students": {"name": str, "age": int, "scores": {"math": int, "science": int}},
    "courses": {"course_name": str, "instructor": str, "students_enrolled": [int]},
    "books": {},
}


def id_lineage(data: Dataset) -> list[tuple]:
    lineages_by_id = {
        row.employee_id: [[row.employee_id, row.employee_id, 0, 0, None]]
        for row in data.rows("employees")
    }
    lineages = [lineage for group in lineages_by_id.values() for lineage in group]
    for change in data.rows("employee_changes"):
        for lineage in lineages_by_id.pop(change.old_id, []):
            id_changed = change.new_id not in (None, change.old_id)
            lineage[1:] = (
                change.new_id,
                lineage[2] + 1,
                lineage[3] + id_changed,
                change.seq,
            )
            if change.new_id is not None:
                lineages_by_id.setdefault(change.new_id, []).append(lineage)
    return [tuple(lineage) for lineage in lineages]


def carry_forward_values(values: dict, feed: list[SimpleNamespace]) -> dict:
    """Return each remaining key's value for a column that is absent from the change feed."""
    values = dict(values)
    for change in feed:
        value = values.pop(change.old_id, None)
        if change.new_id is not None:
            values[change.new_id] = value
    return values


def backup_by_name(data: Dataset) -> list[tuple]:
    email_counts = Counter(row.email for row in data.rows("employees"))
    for change in data.rows("employee_changes"):
        old, new = (
            (image or {}).get("email") for image in (change.old_row, change.new_row)
        )
        if change.old_id is None and change.new_id is None:
            continue
        if change.op == "Insert":
            email_counts[new] += 1
        elif change.op in ("Update", "Delete") and old is not None:
            matched_count = email_counts.pop(old, 0)
            if change.op == "Update":
                email_counts[new] += matched_count
    return list((+email_counts).items())


def replay_transactions(data: Dataset) -> SimpleNamespace:
    """Return the `changes` with their final statuses and the read-only transactions' `views`."""
    table = {row.employee_id: row.salary for row in data.rows("employees")}
    sessions = defaultdict(
        lambda: SimpleNamespace(number=1, autocommit=False, pending=[], marks={})
    )
    changes, views = [], []
    for row in data.rows("txn_log"):
        session = sessions[row.session_id]
        if row.kind == "DML":
            row.txn_no, row.status, row.commit_seq = session.number, "open", None
            session.pending.append(row)
            changes.append(row)
        elif row.kind in ("AUTOCOMMIT_ON", "AUTOCOMMIT_OFF"):
            session.autocommit = row.kind == "AUTOCOMMIT_ON"
        elif row.kind == "SAVEPOINT" and row.savepoint_name is not None:
            session.marks[row.savepoint_name] = row.seq
        elif row.kind == "ROLLBACK_TO" and row.savepoint_name in session.marks:
            while (
                session.pending
                and session.pending[-1].seq > session.marks[row.savepoint_name]
            ):
                session.pending.pop().status = "undone"
        elif row.kind == "READ_ONLY":
            views.append(
                (row.seq, row.session_id, len(table), sum(filter(None, table.values())))
            )

        if row.kind in ("COMMIT", "ROLLBACK") or (
            row.kind == "DML" and session.autocommit
        ):
            for change in session.pending:
                if row.kind == "ROLLBACK":
                    change.status = "rolled_back"
                    continue
                change.status, change.commit_seq = "committed", row.seq
                if change.op == "Delete":
                    table.pop(change.emp_id, None)
                elif change.emp_id is not None:
                    table[change.emp_id] = change.salary
            session.number, session.pending, session.marks = session.number + 1, [], {}
    return SimpleNamespace(changes=changes, views=views)


def settle_transfers(data: Dataset, across_ledgers: bool = False) -> SimpleNamespace:
    """Return every transfer with its status (`verdicts`) and the closing `balances`."""
    accounts = data.rows("accounts")
    transfers = data.rows("transfers")
    balances = {account.acc_id: account.balance for account in accounts}
    ledgers = {account.acc_id: account.ledger_id for account in accounts}
    for request in transfers:
        src, dst, amount = request.src_acc, request.dst_acc, request.amount
        valid_accounts = [
            acc_id
            for acc_id in (src, dst)
            if acc_id in ledgers
            and (across_ledgers or ledgers[acc_id] == request.ledger_id)
        ]
        request.source_balance = balances[src] if src in valid_accounts else None
        if amount is None or amount <= 0:
            request.status = "bad_amount"
        elif src not in valid_accounts:
            request.status = "no_source"
        elif balances[src] is None or balances[src] < amount:
            request.status = "insufficient"
        elif dst not in valid_accounts:
            request.status = "no_destination"
        else:
            request.status = "ok"
            balances[src] -= amount
            balances[dst] = None if balances[dst] is None else balances[dst] + amount
            request.destination_balance = balances[dst]
    return SimpleNamespace(verdicts=transfers, balances=balances)


def linked_groups(nodes: list[int], edges: list[tuple]) -> list[tuple]:
    """Return each node with the minimum node ID and the size of its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if (
            src in components
            and dst in components
            and components[src] is not components[dst]
        ):
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def _parse_strictly(body: str | None):
    """Parse the body as strict JSON, returning the error instead of raising it if invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body or "", parse_constant=reject_constant)
    except ValueError as error:
        return error


def document_fields(bodies: list[tuple]) -> list[tuple]:
    """Return the value count, document count and first `seq` per collection, path and type."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    seqs_by_field = defaultdict(list)
    for seq, collection, body in bodies:
        stack = [("$", _parse_strictly(body))]
        while stack:
            path, value = stack.pop()
            json_type = type_names.get(type(value), "invalid")
            if type(value) in (int, float):
                json_type = "integer" if _has_type(value, int) else "number"
            seqs_by_field[collection, path, json_type].append(seq)
            if json_type == "object":
                stack += [(f"{path}.{name}", member) for name, member in value.items()]
            elif json_type == "array":
                stack += [(f"{path}[]", item) for item in value]
    return [
        (*key, len(seqs), len(set(seqs)), min(seqs))
        for key, seqs in seqs_by_field.items()
    ]


def parse_body(body: str | None, schema: dict) -> tuple[str, dict]:
    """Return the validation status and parsed document, which is empty unless status is `ok`."""
    document = _parse_strictly(body)
    if not isinstance(document, dict):
        return "malformed", {}
    if document.get("_id") is None or not _has_type(document["_id"], int):
        return "bad_id", {}
    return ("ok", document) if _has_type(document, schema) else ("bad_type", {})


def _has_type(value, expected) -> bool:
    if value is None:
        return True
    if isinstance(expected, dict):
        return type(value) is dict and all(
            _has_type(value.get(k), t) for k, t in expected.items()
        )
    if isinstance(expected, list):
        return type(value) is list and all(
            _has_type(item, expected[0]) for item in value
        )
    return type(value) is expected and (expected is str or -(2**63) <= value < 2**63)


def collection_with_inserts(data: Dataset, name: str) -> dict[int, dict]:
    """Return documents keyed and sorted by ID, flagging those from `doc_inserts` as `inserted`."""
    documents = {row._id: {**vars(row), "inserted": False} for row in data.rows(name)}
    for request in data.rows("doc_inserts"):
        status, document = parse_body(request.body, COLLECTION_TYPES[name])
        if request.collection_name == name and status == "ok":
            documents.setdefault(document["_id"], {**document, "inserted": True})
    return dict(sorted(documents.items()))


def bulk_insert(data: Dataset, ordered: bool) -> list[tuple]:
    existing_keys = {
        (name, row._id) for name in COLLECTION_TYPES for row in data.rows(name)
    }
    aborted_batches, results = set(), []
    for request in data.rows("doc_inserts"):
        name = request.collection_name
        doc_id = (
            parse_body(request.body, {})[1].get("_id")
            if name in COLLECTION_TYPES
            else None
        )
        if request.batch_id in aborted_batches:
            status = "skipped"
        elif doc_id is None:
            status = "invalid"
        elif (name, doc_id) in existing_keys:
            status = "duplicate"
        else:
            status = "inserted"
            existing_keys.add((name, doc_id))
        if ordered and status != "inserted":
            aborted_batches.add(request.batch_id)
        results.append((request.seq, request.batch_id, name, doc_id, status))
    return results


def terms(text) -> list[str]:
    def is_word_character(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "Nd"))

    tokens = []
    lowercase_text = text.lower() if type(text) is str else ""
    for is_word, characters in groupby(lowercase_text, is_word_character):
        word = "".join(characters)
        if not is_word or word in ("a", "an", "and", "in", "of", "on", "the", "to"):
            continue
        if word.endswith("ies") and not word.endswith(("aies", "eies")):
            word = word[:-3] + "y"
        elif not word.endswith(("us", "ss")):
            word = word.removesuffix("s")
        tokens.append(word)
    return [word for word in tokens if word]
