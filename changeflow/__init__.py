"""PySpark jobs for change feeds, operations logs, transactions and document collections."""

__version__ = "0.1.0"
