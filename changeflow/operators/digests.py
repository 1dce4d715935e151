"""Find the key ranges where two snapshots differ before shuffling their rows.

Keys are bucketed into ranges of a few dozen rows. Each task XORs its row hashes into one digest per
range, so rows present in both snapshots cancel out. Only ranges with a non-zero digest have to be
compared row by row. The probability of missing a change is 2**-64.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from changeflow.sources.layouts import estimate_size_bytes
from changeflow.sources.scratch import materialize

MIN_DIGEST_BYTES_SETTING = "spark.changeflow.minDigestBytes"
# Below this size, shuffling a snapshot is faster than scanning it a second time.
DEFAULT_MIN_DIGEST_BYTES = 32 << 20

ROWS_PER_RANGE = 64
MAX_BROADCAST_RANGES = 4_000_000


def prune_matching_ranges(
    before: DataFrame, after: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Drop the identical key ranges from two snapshots with the same schema and a unique key.

    The snapshots are returned unchanged if they are small or too many ranges differ to broadcast.
    """
    conf = before.sparkSession.conf
    min_bytes = int(conf.get(MIN_DIGEST_BYTES_SETTING, str(DEFAULT_MIN_DIGEST_BYTES)))
    if estimate_size_bytes(before) < min_bytes:
        return before, after

    key_range = _key_range(before, key)
    hashes = before.unionByName(after).select(
        key_range.alias("_range"), row_hash(before.schema)
    )
    digests = hashes.groupBy("_range").agg(bit_xor("hash").alias("digest"))
    changed_ranges = materialize(digests.filter(col("digest") != 0).select("_range"))
    if changed_ranges.count() > MAX_BROADCAST_RANGES:
        return before, after
    join_args = broadcast(changed_ranges), key_range == col("_range"), "left_semi"
    return before.join(*join_args), after.join(*join_args)


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit `hash` of the schema's columns."""
    return xxhash64(*(_hash(col(f.name), f.dataType) for f in schema)).alias("hash")


def _hash(value: Column, data_type: DataType) -> Column:
    """Hash null-safely. Spark's hash skips nulls, so it misses a value moving to the next field."""
    if isinstance(data_type, StructType):
        parts = [_hash(value[field.name], field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        parts = [transform(value, lambda item: _hash(item, data_type.elementType))]
    else:
        parts = [value]
    return xxhash64(value.isNull(), *parts)


def _key_range(snapshot: DataFrame, key: str) -> Column:
    """Bucket integer keys into ranges sized by interquartile density, and other keys by hash."""
    if not isinstance(snapshot.schema[key].dataType, IntegralType):
        return pmod(xxhash64(key), lit(max(snapshot.count() // ROWS_PER_RANGE, 1)))
    num_rows, quartiles = snapshot.agg(
        count("*"), percentile_approx(key, [0.25, 0.75], 20)
    ).first()
    num_ranges, (q1, q3) = max(num_rows // ROWS_PER_RANGE, 1), quartiles or (0, 0)
    width = min(max(math.ceil(2 * (q3 - q1) / num_ranges), ROWS_PER_RANGE), 2**62)
    return call_function("div", col(key), lit(width))
