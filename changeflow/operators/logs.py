"""Shared log utilities. Rows are ordered by `seq`, and rows with the same `seq` are duplicates."""

from pyspark.sql import Column, DataFrame


def deduplicate_log(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `seq` and the given columns (all by default) and deduplicate redelivered rows.

    To minimize shuffled data, filter first and pass only the required columns.
    """
    return (log.select("seq", *columns) if columns else log).distinct()
