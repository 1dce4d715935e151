"""Atomic publishing of a job's output tables.

Every write goes to a new folder. A small manifest, written last, lists the folders that make up
each table. An interrupted run publishes nothing, a rerun replaces its previous results, and files
are never overwritten or deleted. Only one job may write to an output at a time.

    <output>/_published/0000000003.json
    <output>/<table>/0000000003-<random>/part-*.parquet
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from changeflow.sources import layouts, schemas
from changeflow.sources.files import Location
from changeflow.sources.layouts import KeySet
from changeflow.sources.scratch import new_scratch_path
from changeflow.sources.versions import (
    DELETED,
    VERSION,
    get_live_rows,
    newest_versions,
    merge_latest_versions,
)

CONCURRENT_WRITES = 8
FOLDERS_PER_MERGE = 16

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """The manifest entry for one table.

    Either its folders are partitioned by the column `day`, or its first folder is bucketed by the
    column `key`, if set (see `layouts`). `source` optionally identifies the data that the table
    was derived from.
    """

    schema: dict
    file_format: str
    folders: list[str]
    additions: int = 0
    day: str | None = None
    key: str | None = None
    buckets: int = 0
    source: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def widths(self) -> dict[str, int]:
        return schemas.widths(self.columns)

    def written_by(self, versions: Sequence[int]) -> "StoredTable":
        """Return this entry with only the folders written by the given release versions."""
        prefixes = tuple(f"{version:010d}-" for version in versions)
        folders = [f for f in self.folders if f.rpartition("/")[2].startswith(prefixes)]
        return replace(self, folders=folders)


class Output:
    """The tables published under one path, which defaults to a temporary shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark))
        self.folder = Location(spark, self.path)
        self.manifests = self.folder / "_published"
        self.version = self._latest_version()
        entries = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.tables = {name: StoredTable(**entry) for name, entry in entries.items()}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, key_set: KeySet | None = None) -> DataFrame:
        """Read a table as last published, optionally filtered to the keys in `key_set`.

        The returned DataFrame is a snapshot: later releases do not change it.
        """
        if name not in self.tables:
            raise KeyError(
                f"{self.path} has no table {name!r}, only {sorted(self.tables)}"
            )
        df = self.assemble(self.tables[name], key_set)
        return get_live_rows(df) if VERSION in df.columns else df

    def assemble(self, table: StoredTable, key_set: KeySet | None = None) -> DataFrame:
        """Read a manifest entry. For versioned tables, keep only the latest version per key."""
        if table.key is None:
            return key_set.select(self.scan(table)) if key_set else self.scan(table)
        path = str(self.folder / table.folders[0])
        df = layouts.read_by_key(
            self.spark, path, table.columns, table.key, table.buckets
        )
        buckets = table.buckets if key_set and key_set.key == table.key else 0
        df = (key_set.own_buckets(df, buckets) if buckets else df).to(table.columns)
        if table.folders[1:]:
            delta_df = self.scan(replace(table, folders=table.folders[1:]))
            if VERSION in df.columns:
                df = merge_latest_versions(df, delta_df, table.key, table.buckets)
            else:
                df = df.unionByName(delta_df)
        return key_set.select(df, buckets) if key_set else df

    def scan(self, table: StoredTable) -> DataFrame:
        """Read all rows in the folders of a manifest entry."""
        reader = self.spark.read.format(table.file_format).schema(table.columns)
        paths = [f"{self.path}/{folder}" for folder in table.folders]
        if table.day is None:
            return reader.load(paths)
        # This option allows date partitions to be spread across multiple root folders.
        return reader.load(paths, ignoreInvalidPartitionPaths=True).select(
            *table.columns.names
        )

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage writes and publish them atomically if the block exits without an error."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            release = Release(self, pool)
            yield release
            tables = release.finish()
        if tables != self.tables:
            entries = {name: asdict(table) for name, table in tables.items()}
            self._manifest(self.version + 1).create_text(json.dumps(entries, indent=1))
            self.version, self.tables = self.version + 1, tables

    def publish(self, **tables: DataFrame) -> "Output":
        """Replace the given tables in one release."""
        with self.release() as release:
            for name, df in tables.items():
                release.replace(name, df)
        return self

    def _manifest(self, version: int) -> Location:
        return self.manifests / f"{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long history.

        This relies on versions being consecutive, starting at 1.
        """
        version, step = 0, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Release:
    """The next version of an output. Its tables are written concurrently, as separate Spark jobs.

    A string that exceeds its column's declared width fails the release.
    """

    def __init__(self, output: Output, pool: Executor):
        self.previous = output
        self.version = output.version + 1
        self.tables = dict(output.tables)
        self._pool = pool
        self._writes: list[tuple[str, Future]] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by_day: str | None = None,
        by_key: str | None = None,
    ) -> None:
        """Replace a table with `df`, optionally partitioned by date or bucketed by key."""
        schema = df.schema.toNullable()
        buckets = layouts.estimate_bucket_count(df) if by_key else 0
        table = StoredTable(
            schema.jsonValue(), file_format, [], 0, by_day, by_key, buckets
        )
        self._start_write(name, table, df)

    def append(
        self, name: str, df: DataFrame, by_day: str | None = None, widen: bool = False
    ) -> None:
        """Append rows to a table, creating it if needed. Existing files are not modified.

        `widen` enables schema evolution: new columns and nested fields in `df` are added to the
        table, and missing ones are read as null. Type changes are always rejected.
        """
        if name not in self.tables:
            self.replace(name, df, by_day=by_day)
            return
        table = self.tables[name]
        stored, incoming = (
            dict(schemas.field_types(s)) for s in (table.columns, df.schema)
        )
        if stored | incoming != incoming | stored or (stored != incoming and not widen):
            raise ValueError(f"{name} holds {stored}, not {incoming}")
        schema = schemas.merge_schemas(table.columns, df.schema)
        self._start_write(
            name, replace(table, schema=schema.jsonValue()), df.to(schema)
        )

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Merge = lambda df: df,
        by_day: str | None = None,
    ) -> None:
        """Append a batch to a table, using tiered compaction to keep the folder count low.

        Every 16 appends are compacted into one folder, every 16 of those into one again, and so
        on. `merge_fn` may combine rows before they are written; readers must then apply it too.
        """
        table = self.tables.get(name)
        if table is not None:
            additions = carry = table.additions + 1
            num_retained = len(table.folders)
            while carry % FOLDERS_PER_MERGE == 0:
                carry = carry // FOLDERS_PER_MERGE
                num_retained = num_retained - (FOLDERS_PER_MERGE - 1)
            if to_compact := table.folders[num_retained:]:
                stored_df = self.previous.scan(
                    replace(self._written(name), folders=to_compact)
                )
                df = stored_df.unionByName(df, allowMissingColumns=True)
            self.tables[name] = replace(
                table, folders=table.folders[:num_retained], additions=additions
            )
        self.append(name, merge_fn(df), by_day, widen=True)

    def accumulate_by_key(
        self, name: str, df: DataFrame, key: str, merge_fn: Merge
    ) -> None:
        """Like `accumulate`, for a table that is looked up by a non-null `key`.

        The first write creates the bucketed base. Later writes are deltas, compacted into the base
        once they reach its size, so the cost scales with the new rows rather than the table size.
        """
        table = self.tables.get(name)
        if table and self._size(table.folders[1:]) < self._size(table.folders[:1]):
            self.accumulate(name, df, merge_fn)
            return
        if table:
            stored_df = self.previous.scan(self._written(name))
            df = merge_fn(stored_df.unionByName(df, allowMissingColumns=True))
        self.replace(name, df, by_key=key)

    def upsert(self, name: str, df: DataFrame, key: str) -> None:
        """Upsert rows by a non-null key. Keys must be unique in the first call.

        Rows may include a `_version`, which defaults to the release version, and a `_deleted`
        tombstone flag. `Output.read` returns the latest version of each key.
        """
        defaults = {VERSION: lit(self.version).cast("bigint"), DELETED: lit(False)}
        df = df.withColumns(
            {c: value for c, value in defaults.items() if c not in df.columns}
        )
        self.accumulate_by_key(name, df, key, partial(newest_versions, key=key))

    def add_column(self, name: str, column: str, data_type: DataType) -> None:
        """Add a column without rewriting any files. It is null for existing rows.

        The width of a `VarcharType` is stored with the table and enforced on every later write.
        """
        schema = self.tables[name].columns
        if column in schema.names:
            raise ValueError(f"{name} already has a column {column!r}")
        schema.add(schemas.declare_column(column, data_type))
        self.tables[name] = replace(self.tables[name], schema=schema.jsonValue())

    def set_source(self, name: str, source: str) -> None:
        """Record what a table was derived from, so that readers can detect when it is stale."""
        self.tables[name] = replace(self.tables[name], source=source)

    def read(self, name: str) -> DataFrame:
        """Read a table as staged in this release, so that other tables can be derived from it."""
        return self.previous.scan(self._written(name))

    def added(self, name: str) -> DataFrame:
        """Read only the rows that this release wrote to a table."""
        return self.previous.scan(self._written(name).written_by([self.version]))

    def cancel(self) -> None:
        """Discard the changes staged so far, so that they are not published."""
        self.tables = dict(self.previous.tables)

    def finish(self) -> dict[str, StoredTable]:
        """Wait for all writes and return the next manifest's entries."""
        for _, future in self._writes:
            future.result()
        return self.tables

    def _written(self, name: str) -> StoredTable:
        for table_name, future in self._writes:
            if table_name == name:
                future.result()
        return self.tables[name]

    def _size(self, folders: Sequence[str]) -> int:
        return sum((self.previous.folder / folder).size() for folder in folders)

    def _start_write(self, name: str, table: StoredTable, df: DataFrame) -> None:
        folder = f"{name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        df = schemas.enforce_column_widths(df, table.columns)
        if table.day:
            save = partial(layouts.write_by_day, df, day=table.day)
        elif table.key and not table.folders:
            save = partial(
                layouts.write_by_key, df, key=table.key, buckets=table.buckets
            )
        else:
            save = df.write.format(table.file_format).save
        save = inheritable_thread_target(df.sparkSession)(save)
        self._writes.append(
            (name, self._pool.submit(save, str(self.previous.folder / folder)))
        )
        self.tables[name] = replace(table, folders=[*table.folders, folder])
