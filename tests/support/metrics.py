"""Scan, shuffle and broadcast metrics collected from a query's executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from changeflow.sources import scratch
from changeflow.sources.output import Release


class Scan(NamedTuple):
    description: str
    files: int
    rows: int
    is_moved: bool


class Run:
    """Executes a query. Its `scans` record whether their rows reach a shuffle before any join."""

    def __init__(self, df: DataFrame):
        self.rows = df.collect()
        self.scans = []
        self.shuffled_rows = 0
        self.broadcast_rows = 0
        for node, is_shuffled in _walk_plan_nodes(
            df._jdf.queryExecution().executedPlan(), False
        ):
            if node.nodeName().startswith("Scan parquet"):
                counts = _get_metric(node, "numFiles"), _get_metric(
                    node, "numOutputRows"
                )
                paths = node.relation().location().rootPaths().mkString(",")
                self.scans.append(
                    Scan(f"{paths} {node.metadata().toString()}", *counts, is_shuffled)
                )
            elif node.nodeName() == "Exchange":
                self.shuffled_rows += _get_metric(node, "shuffleRecordsWritten")
            elif node.nodeName() == "BroadcastExchange":
                self.broadcast_rows += _get_metric(node, "numOutputRows")

    def scans_of(self, directory: str) -> list[Scan]:
        return [scan for scan in self.scans if directory in scan.description]

    def rows_read(self, directory: str) -> int:
        return sum(scan.rows for scan in self.scans_of(directory))


def record_writes(monkeypatch) -> list[Run]:
    """Patch scratch and release writes to append a `Run` for each table to the returned list."""
    runs = []
    scratch_write = scratch._write
    release_write = Release._start_write

    def record_scratch_write(df, *args):
        runs.append(Run(df))
        return scratch_write(df, *args)

    def record_release_write(release, name, table, df):
        runs.append(Run(df))
        release_write(release, name, table, df)

    monkeypatch.setattr(scratch, "_write", record_scratch_write)
    monkeypatch.setattr(Release, "_start_write", record_release_write)
    return runs


def _walk_plan_nodes(node, is_shuffled: bool) -> Iterator[tuple]:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    yield node, is_shuffled
    for child in children:
        yield from _walk_plan_nodes(
            child, name == "Exchange" or (is_shuffled and "Join" not in name)
        )


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
