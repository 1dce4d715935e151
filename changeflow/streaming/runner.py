"""Streaming runner that reads a log and publishes one release per micro-batch.

A log is either a folder of Parquet files or a table that an upstream job publishes incrementally.
For the latter, Spark streams the upstream manifests, and each batch reads the folders they added.
Uncommitted files from interrupted runs and files superseded by later runs are therefore never read.
"""

import math
import time
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery

from changeflow.sources.files import Location
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import scratch_scope
from changeflow.sources.tables import (
    SCHEMAS,
    cast_to_declared_schema,
    find_upstream_output,
    table_path,
)

BatchStep = Callable[[DataFrame, Release], None]

# Split a backlog into at least this many batches, so an interruption does not lose all progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def stream_log(
    input_dir: str,
    name: str,
    step: BatchStep,
    output: Output,
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Stream a log through `start_stream`, oldest files first, and await termination.

    The log is resolved the same way as in `scan_table`. Put row-level transforms in `prepare`: its
    filters and projections are pushed down to the file scan, while those in `step` cannot be.
    """
    upstream = find_upstream_output(output.spark, input_dir, name)
    _check_same_source_log(
        output, upstream.tables[name].folders[0] if upstream else name
    )
    if upstream:
        query = _stream_releases(
            upstream,
            name,
            lambda df, release: step(prepare(df), release),
            output,
            every,
        )
    else:
        query = _stream_files(
            table_path(input_dir, name), name, step, output, every, prepare
        )
    try:
        # Poll in Python instead of blocking in the JVM so an interrupt can stop the query cleanly.
        while every and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()


def _check_same_source_log(output: Output, log_id: str) -> None:
    """Raise if resuming from a different log, whose rows would be mistaken for duplicates."""
    marker = output.folder / "_following"
    if not marker.exists():
        marker.create_text(log_id)
    elif marker.read_text() != log_id:
        raise ValueError(
            f"{output.path} follows another log. Stream this one to a new output."
        )


def _stream_files(
    path: str,
    name: str,
    step: BatchStep,
    output: Output,
    every: str | None,
    prepare: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    spark = output.spark
    if not Location(spark, path).is_folder():
        path = _split_log_file(path, SCHEMAS[name], output)
    backlog = spark.read.schema(SCHEMAS[name]).parquet(path)
    num_files = len(backlog.inputFiles())
    if not num_files:
        # An empty source triggers no batch, so run the step once to create the tables for readers.
        with output.release() as release:
            step(prepare(backlog), release)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", _files_per_batch(num_files, every)
    )
    return start_stream(
        prepare(reader.schema(SCHEMAS[name]).parquet(path)), step, output, every
    )


def _stream_releases(
    upstream: Output, name: str, step: BatchStep, output: Output, every: str | None
) -> StreamingQuery:
    def process_manifests(manifests: DataFrame, release: Release) -> None:
        versions = [version for (version,) in manifests.take(MAX_FILES_PER_BATCH)]
        increment = (
            Output(upstream.spark, upstream.path).tables[name].written_by(versions)
        )
        if increment.folders:
            step(cast_to_declared_schema(upstream.scan(increment), name), release)

    reader = upstream.spark.readStream.options(
        maxFilesPerTrigger=_files_per_batch(upstream.version, every),
        pathGlobFilter="*.json",
    )
    version = substring_index("_metadata.file_name", ".", 1).cast("bigint")
    manifests = reader.text(str(upstream.manifests), wholetext=True).select(version)
    return start_stream(manifests, process_manifests, output, every)


def _files_per_batch(backlog_size: int, every: str | None) -> int:
    batch_size = (
        MAX_FILES_PER_BATCH if every else max(backlog_size // BACKLOG_BATCHES, 1)
    )
    return min(batch_size, MAX_FILES_PER_BATCH)


def _split_log_file(path: str, schema: str, output: Output) -> str:
    """Split a single-file log, which Spark cannot stream, into parts ordered by modification time.

    Each version of the file is split only once, so a restart sees the same parts. Rows repeated in
    a later version are handled as ordinary duplicates. Returns the folder containing the parts.
    """
    spark = output.spark
    folder = f"{output.path}/landing"
    marker = Location(spark, f"{folder}/_copied-{Location(spark, path).modified()}")
    if not marker.exists():
        log = spark.read.schema(schema).parquet(path)
        rows_per_file = max(math.ceil(log.count() / BACKLOG_BATCHES), 1)
        log.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        parts = sorted(spark.read.schema(schema).parquet(folder).inputFiles())
        now_ms = time.time_ns() // 1_000_000
        for age_seconds, part in enumerate(reversed(parts)):
            Location(spark, unquote(part)).set_modified(now_ms - 1_000 * age_seconds)
        marker.create_text(path)
    return folder


def start_stream(
    stream: DataFrame, step: BatchStep, output: Output, every: str | None = None
) -> StreamingQuery:
    """Start a query that runs `step` on each micro-batch.

    `every` is the trigger interval; without it, the query processes the available input and stops.
    All tables that a step writes are published atomically. After a restart, Spark replays the
    unfinished batch; steps are idempotent, so no row is counted twice.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(output.spark), output.release() as release:
            step(batch, release)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{output.path}/_checkpoint")
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
