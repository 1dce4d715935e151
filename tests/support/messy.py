"""Generate small random tables that cover the edge cases the schemas allow.

All names, text and malformed documents are synthetic. Values are drawn from small pools to produce
key collisions, chained renames, timestamp ties and nulls in every nullable column. Logs are
shuffled, contain duplicate rows, and have timestamps that are out of order relative to `seq`.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

# Shortly before the hour skipped by the North American daylight saving time (DST) transition.
START = datetime(2025, 3, 9, 1, 50)

NAMES = [
    "Quelmi",
    "Zorveth",
    "Tavrin",
    "tavrin",
    "Tavrin ",
    "",
    "Weiß",
    "e\u0301va",
    "😀x",
    "Жук",
]
ACTORS = ["LOADER"] * 4 + ["HR", "hr", "", "é" * 30, "😀" * 31]
SALARIES = [
    Decimal(base) + Decimal(cents) / 100
    for base in (0, 2_505, 3_500, 5_000, 10_000, 15_000, 18_000, 20_000, 25_000, -2_505)
    for cents in (-1, 0, 0, 1, 50)
]
DEPARTMENTS = [10, 20, 30, 40, 40, 50, 50, 60, 80, 90, 90, 100, 110]
TITLES = [
    "Orrowick",
    "The Vellmar Ledger",
    "Salt over Quennet",
    "salt over quennet",
    "Theory of Off-Road roads",
    " The Broad Railroad",
    "THE stories, aies and series",
    "A bus's glass s ies",
    "of the",
    "cafe\u0301s_42 ½ ٣",
    "",
]
AUTHORS = [
    "Ana Lee",
    "ASHLEE",
    "Lee\n",
    "Lee\n\n",
    "Lee\r\n",
    "Lee ",
    "Leeds",
    "Bo Roads",
    "Жуки",
]
MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    "timed out",
    '[{"_id": 70}]',
    '{"_id": 71',
    '{"_id": 72} trailing',
    '{"_id": 73}{"_id": 74}',
    '{"_id": 75},1',
    '{"_id": 76}]',
    '{"_id": 77,}',
    "{'_id': 78}",
    '{"_id": 079}',
    '{"_id": 80, "note": NaN}',
    '{"_id": 81, "name": "raw\nbreak"}',
    '{"_id": 8.2e1}',
    '{"_id": 83.0}',
    '{"_id": 9223372036854775808}',
    '{"_ID": 84, "origin": {"_id": 85}}',
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    gen = _MessyDataGenerator(seed)
    return {
        "departments": gen.snapshot(
            "department_id", range(10, 100, 10), gen.department
        ),
        "employees": gen.snapshot(
            "employee_id", gen.sample(range(-3, 90), 60), gen.employee
        ),
        "accounts": gen.snapshot("acc_id", range(-2, 28), gen.account),
        "students": gen.snapshot("_id", gen.sample(range(-3, 90), 50), gen.student),
        "courses": gen.snapshot("_id", gen.sample(range(-3, 90), 30), gen.course),
        "books": gen.snapshot("_id", gen.sample(range(-3, 90), 60), gen.book),
        "new_hires": gen.log(80, gen.hire),
        "employee_changes": gen.log(300, gen.change),
        "ops_log": gen.log(900, gen.operation),
        "txn_log": gen.log(600, gen.statement),
        "transfers": gen.log(300, gen.transfer),
        "doc_inserts": gen.log(400, gen.insert),
    }


class _MessyDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.images = {}

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def snapshot(self, key, ids, fields):
        return [{key: value, **fields(value)} for value in ids]

    def log(self, size, fields):
        rows, base_ts = [], START
        for seq in sorted(self.sample(range(-1_000, 10**13), size)):
            base_ts += timedelta(seconds=self.choice([0, 0, 0, 1, 20, 60, 300]))
            if self.random() < 12 / size:
                base_ts += timedelta(hours=self.randrange(72))
            ts = base_ts - timedelta(seconds=self.choice([0] * 12 + [0.3, 1, 600, 601]))
            rows.append({"seq": seq, "ts": ts, **fields(len(rows), ts)})
        rows += self.choices(rows, k=size // 10)
        self.shuffle(rows)
        return rows

    def department(self, _key):
        return {"department_name": self.pick(NAMES)}

    def employee(self, key):
        self.images[key] = {
            "first_name": self.pick(NAMES),
            "last_name": self.pick(NAMES),
            "email": self.pick([f"box{n}" for n in range(25)] + [""]),
            "hire_date": self.pick([START, START + timedelta(minutes=40)]),
            "job_id": self.pick(["CLERK", "LEAD"]),
            "salary": self.pick(SALARIES),
            "commission_pct": self.pick(
                [Decimal("0.00"), Decimal("0.15"), Decimal("0.50")]
            ),
            "department_id": self.pick(DEPARTMENTS),
        }
        return self.images[key]

    def hire(self, _index, _ts):
        return {
            "employee_id": self.pick(range(60, 130)),
            "first_name": self.pick(NAMES),
            "last_name": self.pick(NAMES),
            "salary": self.pick(SALARIES),
            "department_id": self.pick(DEPARTMENTS),
            "department_name": self.pick(NAMES),
        }

    def change(self, index, _ts):
        op = self.choice(["Insert"] * 4 + ["Update"] * 12 + ["Delete"] * 2 + ["update"])
        ids = [1] * 15 + list(range(-3, 30))
        old_id = None if op == "Insert" else self.pick(ids)
        new_id = None if op == "Delete" else self.choice([old_id, self.pick(ids)])
        return {
            "stmt_id": index // 3 + self.randrange(2),
            "actor": self.choice(ACTORS),
            "op": op,
            "old_id": old_id,
            "new_id": new_id,
            "old_row": self.maybe(self.images.get(old_id)),
            "new_row": self.maybe(self.employee(new_id)),
        }

    def operation(self, _index, ts):
        events = ["LOGON", "LOGOFF", "SERVERERROR"] * 5 + [
            "CREATE",
            "ALTER",
            "DROP",
        ] * 2
        return {
            "actor": self.pick(ACTORS),
            "event": self.choice([*events, "GRANT", "STARTUP", "logon"]),
            "obj_owner": self.pick(["HR", "HR", "APP"]),
            "obj_type": self.pick(["TABLE", "TABLE", "VIEW", "T" * 31]),
            "obj_name": self.pick(
                ["EMPLOYEES", "EMPLOYEES", "AUDIT_LOG", "audit_log", "N" * 51]
            ),
            "error_code": self.pick([1017] * 5 + [942]),
            "received_at": ts
            + timedelta(seconds=self.choice([0, 0, 0, 5, 3_600, 3_600, 3_601])),
        }

    def statement(self, _index, _ts):
        kinds = (
            ["DML"] * 24
            + ["SAVEPOINT"] * 5
            + ["ROLLBACK_TO", "AUTOCOMMIT_OFF", "COMMIT"] * 3
        )
        return {
            "session_id": self.choice([1, 1, 1, 2, 2, 3, 4, 5]),
            "actor": self.choice(ACTORS),
            "kind": self.choice(
                [*kinds, "ROLLBACK", "AUTOCOMMIT_ON", "READ_ONLY", "commit"]
            ),
            "savepoint_name": self.pick(["a", "a", "A", "b"]),
            "op": self.pick(["Insert", "Update", "Update", "Delete"]),
            "emp_id": self.pick([1] * 10 + list(range(20))),
            "emp_name": self.pick(NAMES),
            "salary": self.pick(SALARIES),
        }

    def account(self, key):
        balances = ["1000.00", "1000.00", "999.99", "0.00", "-5.00", "4000.50"]
        return {
            "ledger_id": max(key // 6, 1),
            "balance": self.maybe(Decimal(self.choice(balances))),
        }

    def transfer(self, _index, _ts):
        ledger = self.choice([1, 1, 1, 1, 2, 3, 4, 9])
        # Ledger 3 also references an account in ledger 2, and ledger 9 has no accounts.
        account_ids = range({1: -3, 3: 17}.get(ledger, 6 * ledger), 6 * ledger + 6)
        amounts = [
            "1000.00",
            "999.99",
            "250.00",
            "250.00",
            "400.25",
            "0.01",
            "0.00",
            "-3.00",
        ]
        return {
            "ledger_id": ledger if self.random() < 0.95 else 2,
            "src_acc": self.pick(account_ids),
            "dst_acc": self.pick(account_ids),
            "amount": self.maybe(Decimal(self.choice(amounts))),
        }

    def student(self, _key):
        scores = {
            subject: self.pick([70, 75, 79, 80, 85, 90])
            for subject in ("math", "science")
        }
        return {
            "name": self.pick(NAMES),
            "age": self.pick(range(19, 25)),
            "scores": self.maybe(scores),
        }

    def course(self, _key):
        enrolled = [self.pick(range(1, 16)) for _ in range(self.randrange(8))]
        return {
            "course_name": self.pick(TITLES),
            "instructor": self.pick(
                ["Dr. Halvrek", "Dr. Omsquith", "dr. omsquith", "Dr. Omsquith", ""]
            ),
            "students_enrolled": self.maybe(enrolled),
        }

    def book(self, _key):
        return {
            "title": self.pick(TITLES),
            "author": self.pick(AUTHORS),
            "genre": self.pick(["Travel", "travel", "Classic", "", "😀", "￮"]),
            "publication_year": self.pick([-5, 1999, 2000, 2001]),
            "isbn": self.pick(["000-1", "0001"]),
            "rating": self.pick(range(1, 6)),
        }

    def insert(self, index, _ts):
        factories = {
            "students": self.student,
            "courses": self.course,
            "books": self.book,
        }
        collection = self.choice([*factories] * 10 + ["Books"])
        document = {
            "_id": self.choice(range(85, 115)),
            **factories[collection.lower()](None),
        }
        if self.random() < 0.3:
            edge_cases = [
                "7",
                7,
                7.5,
                True,
                None,
                [],
                [1, "2"],
                [2.0],
                [[1]],
                {},
                {"math": "x"},
            ]
            document[self.choice([*document, "extra", "Name"])] = self.choice(
                edge_cases
            )
        if self.random() < 0.1:
            del document[self.choice([*document])]
        body = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return {
            "batch_id": index // 3 + self.randrange(3),
            "collection_name": collection,
            "body": body if self.random() < 0.88 else self.pick(MALFORMED_BODIES),
        }
