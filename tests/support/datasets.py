"""Helpers for accessing a folder of input tables from Spark, DuckDB and plain Python."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.sources.tables import LOGS, SCHEMAS, table_path


@dataclass(frozen=True)
class Dataset:
    folder: Path

    @property
    def path(self) -> str:
        return str(self.folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(table_path(self.path, name))

    def rows(self, name: str) -> list[SimpleNamespace]:
        """Return a table's rows. Log tables are deduplicated and sorted by `seq`."""
        rows = self.arrow(name).to_pylist()
        if name in LOGS:
            by_seq = {row["seq"]: row for row in rows}
            rows = [by_seq[seq] for seq in sorted(by_seq)]
        return [SimpleNamespace(**row) for row in rows]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(table_path(self.path, name)).create_view(name)
            return connection.sql(query).to_arrow_table()


def sample_folder(name: str) -> Path:
    """Return the path of a sample dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def write_dataset(folder: Path, tables: Mapping[str, list[dict]]) -> Dataset:
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(ddl))
        pq.write_table(table, table_path(str(folder), name))
    return Dataset(folder)


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    If `expected` is a DataFrame or Arrow table, also compare column names and types.
    """
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        expected = to_tuples(expected)
    actual_counts = Counter(map(_to_hashable, to_tuples(actual)))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
