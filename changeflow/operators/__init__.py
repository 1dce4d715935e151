"""DataFrame operators that take DataFrames and business rules, independent of storage paths."""
