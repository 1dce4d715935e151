"""Test jobs that cannot be expressed in SQL against row-by-row reference models."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from changeflow.plans import changes, school, streams, transactions, transfers
from tests.support import models
from tests.support.datasets import assert_rows


def loaded_students(data):
    for request in data.rows("doc_inserts"):
        if request.collection_name == "students":
            status, student = models.parse_body(
                request.body, models.COLLECTION_TYPES["students"]
            )
            yield request.seq, status, *flatten_student(student).values()


def flatten_student(student):
    fields = {
        **student,
        **dict.fromkeys(["math", "science"]),
        **(student.get("scores") or {}),
    }
    return {
        name: fields.get(name) for name in ("_id", "name", "age", "math", "science")
    }


def edited_students(data):
    students = [
        flatten_student(s)
        for s in models.collection_with_inserts(data, "students").values()
    ]

    def has_low_science_score(student):
        return student["science"] is not None and student["science"] < 80

    for student in [s for s in students if s["name"] == "Quelmi"][:1]:
        student["age"] = 25
    for student in [
        s for s in students if s["name"] == "Quelmi" and (s["math"] or 0) >= 75
    ][:1]:
        student["science"] = (student["science"] or 0) + 5
    for student in [
        s for s in students if has_low_science_score(s) and (s["age"] or 0) > 22
    ]:
        student["math"] = (student["math"] or 0) + 5
    for student in [
        s for s in students if s["name"] == "Zorveth" and has_low_science_score(s)
    ][:1]:
        students.remove(student)
    return [(*student.values(), "active") for student in students]


def remaining_courses(data):
    for key, course in models.collection_with_inserts(data, "courses").items():
        enrolled = course.get("students_enrolled")
        instructor = course.get("instructor")
        if 2 not in (enrolled or []) and instructor != "Dr. Halvrek":
            num_enrolled = None if enrolled is None else len(enrolled)
            yield key, course.get("course_name"), instructor, num_enrolled, course[
                "inserted"
            ]


def twice_loaded_collections(data):
    book_types = dict.fromkeys(
        ["title", "author", "genre", "publication_year", "isbn"], str
    )
    book_types |= {"publication_year": int, "rating": int}
    types = models.COLLECTION_TYPES | {"books": book_types}
    stored = {
        (name, row._id): (None, None, vars(row))
        for name in types
        for row in data.rows(name)
    }
    requests = [r for r in data.rows("doc_inserts") if r.collection_name in types]
    first_batch = [
        request for request in requests if request.ts < datetime(2025, 3, 22)
    ]
    for load_no, batch in enumerate([first_batch, requests], 1):
        for r in batch:
            status, document = models.parse_body(r.body, types[r.collection_name])
            if status == "ok":
                stored.setdefault(
                    (r.collection_name, document["_id"]), (load_no, r.seq, document)
                )
    for (name, key), (load_no, seq, document) in stored.items():
        fields = {field: document.get(field) for field in types[name]}
        enrolled = fields.get("students_enrolled")
        student = list(flatten_student(fields).values())[1:]
        course = fields.get("course_name"), fields.get("instructor")
        num_enrolled = None if enrolled is None else len(enrolled)
        yield name, key, load_no, seq, *student, *course, num_enrolled, *map(
            fields.get, book_types
        )


def term_counts(data):
    book_counts, occurrences = Counter(), Counter()
    for book in models.collection_with_inserts(data, "books").values():
        terms = models.terms(book.get("title")) + models.terms(book.get("author"))
        book_counts.update(set(terms))
        occurrences.update(terms)
    return [(term, book_counts[term], occurrences[term]) for term in book_counts]


def closing_balances(data):
    settled = models.settle_transfers(data)
    accepted = [request for request in settled.verdicts if request.status == "ok"]
    sent = Counter(r.src_acc for r in accepted)
    received = Counter(r.dst_acc for r in accepted)
    for account in data.rows("accounts"):
        key = account.acc_id
        balances = account.balance, settled.balances[key]
        yield key, account.ledger_id, *balances, sent[key], received[key]


def statement_lines(data):
    for r in models.settle_transfers(data).verdicts:
        if r.status == "ok":
            yield r.seq, "debit", r.ts, r.src_acc, -r.amount, r.source_balance - r.amount
            yield r.seq, "credit", r.ts, r.dst_acc, r.amount, r.destination_balance


def control_totals(data):
    settled = models.settle_transfers(data)
    totals = defaultdict(Counter)
    for account in data.rows("accounts"):
        closing = settled.balances[account.acc_id] or 0
        totals[account.ledger_id].update(
            accounts=1, opening=account.balance or 0, closing=closing
        )
    for request in settled.verdicts:
        ok = request.status == "ok"
        totals[request.ledger_id].update(
            {"ok": 1, "moved": request.amount} if ok else {"no": 1}
        )
    for ledger, t in totals.items():
        shortfall = t["opening"] - t["closing"]
        yield ledger, t["accounts"], t["ok"], t["no"], t["moved"], t[
            "opening"
        ], shortfall, t["closing"]


def account_groups(data):
    edges = [(request.src_acc, request.dst_acc) for request in data.rows("transfers")]
    return models.linked_groups(
        [account.acc_id for account in data.rows("accounts")], edges
    )


def select_fields(rows, names):
    return [tuple(getattr(row, name) for name in names.split()) for row in rows]


EXPECTED = {
    changes.employee_id_lineage: models.id_lineage,
    changes.sync_backup_by_name: models.backup_by_name,
    school.load_documents: loaded_students,
    school.student_records_job: edited_students,
    school.course_records_job: remaining_courses,
    school.collection_load_job: twice_loaded_collections,
    school.discover_document_fields: lambda data: models.document_fields(
        select_fields(data.rows("doc_inserts"), "seq collection_name body")
    ),
    school.export_courses: lambda data: [
        (row._id, "ok", True) for row in data.rows("courses")
    ],
    school.insert_documents: lambda data: models.bulk_insert(data, ordered=False),
    school.insert_ordered_batches: lambda data: models.bulk_insert(data, ordered=True),
    transactions.resolve_transactions: lambda data: select_fields(
        models.replay_transactions(data).changes,
        "seq session_id txn_no status commit_seq",
    ),
    transactions.read_only_totals: lambda data: models.replay_transactions(data).views,
    transfers.transfer_settlement_job: closing_balances,
    transfers.screen_transfers: lambda data: select_fields(
        models.settle_transfers(data).verdicts, "seq ledger_id status source_balance"
    ),
    transfers.settle_across_ledgers: lambda data: select_fields(
        models.settle_transfers(data, across_ledgers=True).verdicts,
        "seq status source_balance",
    ),
    transfers.account_statements: statement_lines,
    transfers.ledger_control_totals: control_totals,
    transfers.linked_account_groups: account_groups,
    streams.stream_transfer_settlement: lambda data: select_fields(
        models.settle_transfers(data).verdicts, "seq ledger_id status"
    ),
    streams.stream_text_index: term_counts,
}

SLICED_PLANS = [
    changes.employee_id_lineage,
    changes.sync_backup_by_name,
    school.insert_ordered_batches,
    transactions.read_only_totals,
    transfers.screen_transfers,
    transfers.settle_across_ledgers,
    transfers.account_statements,
]


@pytest.mark.parametrize("plan", EXPECTED)
def test_result_matches_reference_model(spark, dataset, plan):
    assert_rows(plan(spark, dataset.path), EXPECTED[plan](dataset))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("plan", SLICED_PLANS)
def test_slicing_hot_keys_preserves_results(spark, messy, plan):
    assert_rows(plan(spark, messy.path), EXPECTED[plan](messy))
