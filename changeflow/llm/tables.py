"""Helpers for reading, materializing and joining the tables used by the corpus operators."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    from_json,
    inline,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from changeflow.sources.layouts import read_by_key, write_without_shuffle
from changeflow.sources.scratch import materialize, new_scratch_path, session_settings

MAX_BROADCAST_BYTES = 32 << 20

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# A task writes to this many buckets concurrently and only falls back to sorting beyond that limit.
_BUCKET_SETTINGS = _STORE_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small table as a literal in the query plan, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1).select(inline(from_json(lit(rows_json), ArrayType(row_type))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_settings = {key: conf.get(key) for key in _STORE_SETTINGS}
    try:
        for key, value in _STORE_SETTINGS.items():
            conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in previous_settings.items():
            conf.set(key, value)


def store_in_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like `store`, but bucket rows already clustered by `key` so joins on it do not shuffle them."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    with session_settings(spark, _BUCKET_SETTINGS):
        write_without_shuffle(df, path, key, buckets)
    return read_by_key(spark, path, df.schema.toNullable(), key, buckets)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's uncompressed size is within the broadcast limit."""
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (df.agg(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized table is small. Otherwise the join shuffles."""
    return broadcast(df) if is_broadcastable(df) else df


def prefilter_by_hash(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose 64-bit hash `key` may be in the single-column `keys_df`, without shuffling `df`.

    Uses a bitset of at most 2**21 words, which allows a few false positives but no false negatives.
    With `how="left_anti"`, returns the remaining rows instead.
    """

    def word_index(hashes: Column) -> Column:
        return shiftrightunsigned(hashes, 43)

    def bit_mask(hashes: Column) -> Column:
        bit_index = hashes.bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    member = col("member")
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    by_word = keys_df.toDF("member").groupBy(word_index(member).alias(word_col))
    bitset_df = by_word.agg(bit_or(bit_mask(member)).alias(bits_col))
    is_set = (word_index(key) == col(word_col)) & (
        bit_mask(key).bitwiseAND(col(bits_col)) != 0
    )
    return df.join(broadcast(bitset_df), is_set, how)


def join_sparse(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on a 64-bit hash key, for a large `df` with few matches in the materialized `lookup_df`.

    If `lookup_df` is too large to broadcast, most unmatched rows are filtered out before the
    shuffle.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key)
    return prefilter_by_hash(df, col(key), lookup_df.select(key)).join(lookup_df, key)
