"""DuckDB reference queries that define the expected output of the account queries in tests.

Jobs that check running balances have no reference query, as each result depends on all earlier ones.
"""

UNCHECKED_POSTINGS = """
WITH posted AS (
    SELECT DISTINCT t.* FROM transfers t
    JOIN accounts s ON s.acc_id = t.src_acc AND s.ledger_id = t.ledger_id
    JOIN accounts d ON d.acc_id = t.dst_acc AND d.ledger_id = t.ledger_id
    WHERE amount > 0
), totals AS (
    SELECT *, coalesce((SELECT sum(amount) FROM posted WHERE src_acc = acc_id), 0) AS paid,
           coalesce((SELECT sum(amount) FROM posted WHERE dst_acc = acc_id), 0) AS received
    FROM accounts
)
SELECT acc_id, paid::DECIMAL(28, 2) AS debits, received::DECIMAL(28, 2) AS credits,
       (balance - paid + received)::DECIMAL(28, 2) AS closing_balance,
       coalesce(closing_balance < 0, false) AS overdrawn
FROM totals
"""

BALANCES_PLUS_TEN = """
SELECT acc_id, balance, (balance + 10)::DECIMAL(18, 2) AS updated_value FROM accounts
"""
