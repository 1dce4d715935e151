"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor. Unlike a checkpointed RDD it also tells the optimizer its
true size and lets each reader prune columns, which matters inside loops.
"""

import functools
import uuid
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from changeflow.sources.files import TemporaryFolder

SHARED_MOUNT_SETTING = "spark.changeflow.sharedMount"
# Let each task write its few files concurrently, avoiding the default sort by partition.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_local_default: str | None = None


def set_local_default(folder: str) -> None:
    """Give local sessions without `spark.checkpoint.dir` this folder instead of the warehouse."""
    global _local_default
    _local_default = folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured, except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        return _local_default or spark.conf.get("spark.sql.warehouse.dir")
    needs_mount = checkpoint_dir.startswith("file:") and not context.master.startswith(
        "local"
    )
    if needs_mount and spark.conf.get(SHARED_MOUNT_SETTING, "false") != "true":
        hint = f"If it is, set {SHARED_MOUNT_SETTING}=true."
        warnings.warn(
            f"{checkpoint_dir} must be mounted on every machine. {hint}", stacklevel=1
        )
    return checkpoint_dir


@functools.cache
def _get_application_folder(context: SparkContext, parent: str) -> str:
    return TemporaryFolder(SparkSession(context), parent).path


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, valid until the `scratch_scope` or the application ends."""
    return f"{_get_current_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required in long-running applications."""
    folder = TemporaryFolder(spark, _get_current_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating its lineage."""
    return _write(df, new_scratch_path(df.sparkSession))


def materialize_partitioned(df: DataFrame, by: str) -> DataFrame:
    """Like `materialize`, but partitioned by the low-cardinality column `by`.

    Filters on that column prune partitions, so several readers can share one pass over `df`.
    """
    with session_settings(df.sparkSession, UNSORTED_WRITES):
        return _write(df, new_scratch_path(df.sparkSession), [by])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of the block."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


class ScratchTable:
    """An intermediate table that can be appended to or replaced across iterations.

    It is deleted with the scope it was created in, or on exit when used as a context manager.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _get_current_folder(spark)
        self._parts: list[tuple[TemporaryFolder, DataFrame]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._remove_first(len(self._parts))

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append `df` and return only the newly written rows."""
        folder = TemporaryFolder(self._spark, self._parent)
        self._parts.append((folder, _write(df, f"{folder.path}/rows", partition_by)))
        return self._parts[-1][1]

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df`, which may be derived from the existing rows, then delete those rows."""
        written_df = self.append(df)
        self._remove_first(len(self._parts) - 1)
        return written_df

    def read(self) -> DataFrame:
        """Read all parts in a single scan, using the schema of the first part."""
        reader = self._spark.read.schema(self._parts[0][1].schema)
        return reader.parquet(*(f"{folder.path}/rows" for folder, _ in self._parts))

    def _remove_first(self, count: int) -> None:
        for folder, _ in self._parts[:count]:
            folder.remove()
        del self._parts[:count]


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
