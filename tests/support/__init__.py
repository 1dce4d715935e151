"""Test datasets, row-by-row reference implementations of the jobs, and assertion helpers."""
