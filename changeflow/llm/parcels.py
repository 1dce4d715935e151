"""Shuffle large numbers of small records by packing them into a few compressed rows.

One Spark row per shingle or fingerprint would take several times the size of the corpus. Instead,
tasks pack fixed-width records into one batch per bucket, and Spark groups the batches by bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from changeflow.llm.arrays import mix64, run_start_mask

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_FANOUT = 512
_ROW_BYTES = 64


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle of packed records across a fixed number of buckets.

    With millions of buckets, a task would have only a record or two for each. Instead, it writes to
    at most `MAX_FANOUT` bucket ranges, and an intermediate bucket in each range repartitions the
    records further. This keeps batches large and groups small at any corpus size.
    """

    buckets: int

    @classmethod
    def sized_for(cls, documents: DataFrame) -> "Exchange":
        """Create an exchange with enough buckets to give each an equal, bounded amount of text."""
        total_bytes = (
            documents.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        return cls(max(parallelism, math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET)))

    def home_of(self, *columns: str) -> Column:
        """Hash `columns` to a bucket id, distributing rows evenly."""
        return pmod(xxhash64(*columns), lit(self.buckets)).cast("int")

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash integer keys to evenly distributed bucket ids."""
        return (mix64(keys) % np.uint64(self.buckets)).astype(np.int32)

    def send(
        self, records: np.ndarray, buckets: np.ndarray, source_bucket: pa.Scalar
    ) -> pa.Table:
        """Pack records from `source_bucket` for the first shuffle stage. Runs inside a task."""
        return _pack_for_relay(
            records, buckets, source_bucket.as_py(), self._spans()[0]
        )

    def deliver(self, packed_records: DataFrame, dtype: np.dtype) -> GroupedData:
        """Run the remaining shuffle stages and group the packed records by destination bucket."""
        for span in self._spans()[1:]:
            packed_records = _shuffle_to_final_buckets(packed_records, dtype, span)
        return packed_records.groupBy("bucket")

    def _spans(self) -> list[int]:
        """Return the width of the bucket range that a record is routed to in each stage."""
        num_stages = max(math.ceil(math.log(self.buckets, MAX_FANOUT)), 1)
        fanout = math.ceil(self.buckets ** (1 / num_stages))
        return [
            fanout**remaining_stages for remaining_stages in reversed(range(num_stages))
        ]


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialize and compress records into one row per bucket.

    Numeric fields compress best when split into byte planes, and text in its original byte order.
    A record may have one array of text bytes, which must be its last field.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    starts = np.flatnonzero(run_start_mask(buckets))
    numeric_bytes = _numeric_itemsize(records.dtype)
    compress = zstandard.ZstdCompressor(level=1).compress
    batches = (rows.take(indices, 0) for indices in np.split(order, starts)[1:])
    payloads = [
        compress(
            batch[:, :numeric_bytes].T.tobytes() + batch[:, numeric_bytes:].tobytes()
        )
        for batch in batches
    ]
    columns = [pa.array(buckets[starts], pa.int32()), pa.array(payloads, pa.binary())]
    return pa.table(columns, ["bucket", "records"])


def unpack_records(packed_records: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress and deserialize all packed records. Order is not guaranteed."""
    decompress = zstandard.ZstdDecompressor().decompress
    numeric_bytes = _numeric_itemsize(dtype)
    batches = [np.zeros((0, dtype.itemsize), np.uint8)]
    for payload in packed_records["records"].to_pylist():
        data = np.frombuffer(decompress(payload), np.uint8)
        count = len(data) // dtype.itemsize
        batch = np.empty((count, dtype.itemsize), np.uint8)
        batch[:, :numeric_bytes] = (
            data[: numeric_bytes * count].reshape(numeric_bytes, count).T
        )
        batch[:, numeric_bytes:] = data[numeric_bytes * count :].reshape(count, -1)
        batches.append(batch)
    return np.concatenate(batches).ravel().view(dtype)


def make_records(
    dtype: np.dtype, num_rows: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from the given fields, filling the other fields with zeros."""
    records = np.zeros(num_rows, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _numeric_itemsize(dtype: np.dtype) -> int:
    if dtype.names:
        return sum(_numeric_itemsize(dtype[name]) for name in dtype.names)
    return 0 if dtype.shape else dtype.itemsize


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "<i4"), ("record", dtype)])


def _pack_for_relay(
    records: np.ndarray, buckets: np.ndarray, source_bucket: int, span: int
) -> pa.Table:
    if span == 1:
        return pack_records(records, buckets)
    dtype = _bucketed_dtype(records.dtype)
    bucketed = make_records(dtype, len(records), bucket=buckets, record=records)
    return pack_records(bucketed, buckets // span * span + source_bucket % span)


def _shuffle_to_final_buckets(
    packed_records: DataFrame, dtype: np.dtype, span: int
) -> DataFrame:
    def repartition_group(group: pa.Table) -> pa.Table:
        bucketed = unpack_records(group, _bucketed_dtype(dtype))
        source_bucket = group["bucket"][0].as_py()
        return _pack_for_relay(
            bucketed["record"].copy(), bucketed["bucket"], source_bucket, span
        )

    return packed_records.groupBy("bucket").applyInArrow(
        repartition_group, PACKED_RECORDS_SCHEMA
    )
