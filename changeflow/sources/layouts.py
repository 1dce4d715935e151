"""Table layouts that use Spark's native partitioning and bucketing for data skipping.

*Partitioned by day*: one directory per date. Filters on the date column prune other partitions.

*Bucketed by key*: each bucket is sorted by the key and written in small Parquet pages. Joins on the
key avoid shuffling the table, and lookups read only a few pages from the matching buckets.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, pmod
from pyspark.sql.types import StructType

from changeflow.functions.predicates import any_of, all_not_null

BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 8
ROWS_PER_PAGE = 512
# Maximum number of keys pushed down as IN lists. Larger sets use bucket pruning and a range filter.
MAX_LISTED_KEYS = 200

# Parquet skips pages by value for IN lists up to this size, but only by min/max for longer ones.
_KEYS_PER_LIST = 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def write_by_day(df: DataFrame, path: str, day: str) -> None:
    """Write Parquet partitioned by `day`, rebalanced to avoid small files and split skewed days."""
    df.hint("rebalance", day).write.partitionBy(day).parquet(path)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate how many task-sized buckets `df` needs.

    The count is capped by the session's shuffle partition and bucket limits, but is never less
    than `MIN_BUCKETS`.
    """
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    max_buckets = min(int(df.sparkSession.conf.get(conf_key)) for conf_key in conf_keys)
    return max(
        min(math.ceil(estimate_size_bytes(df) / BUCKET_BYTES), max_buckets), MIN_BUCKETS
    )


def write_by_key(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write Parquet bucketed and sorted by `key`.

    Spark splits a hot key's bucket across several tasks, each of which writes its own file.
    """
    options = {"path": path, "parquet.page.row.count.limit": ROWS_PER_PAGE}
    writer = (
        df.hint("rebalance", buckets, key).write.format("parquet").options(**options)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table_name)


def write_without_shuffle(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write bucketed Parquet like `write_by_key`, but without a shuffle.

    Each task writes one file per bucket it has rows for, which suits input clustered by key.
    Small row groups limit the memory buffered for open files.
    """
    writer = df.write.format("parquet").options(
        **{"path": path, "parquet.block.size": 1 << 20}
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.bucketBy(buckets, key).saveAsTable(table_name)


def read_by_key(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read the output of `write_by_key` as a bucketed table."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'
        """)
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"changeflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class KeySet:
    """Lookup keys for a table, with a `condition` that can be pushed down to its scan."""

    key: str
    keys: DataFrame
    condition: Column
    is_listed: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeySet":
        """Build a key set from a column's non-null values. `df` is evaluated multiple times."""
        keys = df.select(key).filter(all_not_null(key)).distinct()
        key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
        if len(key_values) > MAX_LISTED_KEYS:
            in_range = col(key).between(*df.agg(F.min(key), F.max(key)).first())
            return cls(key, keys, in_range, is_listed=False)
        chunks = (
            key_values[i : i + _KEYS_PER_LIST]
            for i in range(0, len(key_values), _KEYS_PER_LIST)
        )
        return cls(key, keys, any_of(*map(col(key).isin, chunks)), is_listed=True)

    def own_buckets(self, scan: DataFrame, buckets: int) -> DataFrame:
        """Prune a `read_by_key` scan to the bucket files for these keys."""
        if self.is_listed:
            return scan
        bucket_ids = self.keys.agg(
            collect_set(pmod(F.hash(self.key), buckets))
        ).first()[0]
        if len(bucket_ids) == buckets:
            return scan
        # Spark suffixes each bucket file's stem with an underscore and the bucket id.
        bucket_id_expr = "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
        return scan.filter(f"{bucket_id_expr} IN ({', '.join(map(str, bucket_ids))})")

    def select(self, table: DataFrame, buckets: int = 0) -> DataFrame:
        """Return the rows of `table` that match these keys.

        If `buckets` is set for a table bucketed by this key, the keys are repartitioned to match
        instead of being broadcast through the driver.
        """
        filtered = table.filter(self.condition)
        if self.is_listed:
            return filtered
        keys = self.keys
        if buckets:
            keys = keys.repartition(buckets, self.key).hint("shuffle_hash")
        return filtered.join(keys, self.key, "left_semi").select(*table.columns)
