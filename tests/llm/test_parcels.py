"""Test that records are shuffled to their buckets intact, with fan-out bounded at any scale."""

import numpy as np
import pyarrow as pa

from changeflow.llm.parcels import MAX_FANOUT, Exchange, make_records, unpack_records
from tests.support.datasets import assert_rows


def test_routes_records_to_millions_of_buckets_with_bounded_fanout(spark):
    exchange = Exchange(12_000_000)
    dtype = np.dtype([("number", "<i8"), ("flag", "?")])
    numbers = np.arange(-1_000, 1_000)
    buckets = exchange.bucket_of(numbers)
    batches = exchange.send(
        make_records(dtype, 2_000, number=numbers), buckets, pa.scalar(77)
    )
    assert len(batches) <= MAX_FANOUT

    def unpack_bucket(group):
        received = unpack_records(group, dtype)["number"].copy()
        return pa.table(
            {"number": received, "bucket": pa.repeat(group["bucket"][0], len(received))}
        )

    grouped = exchange.deliver(spark.createDataFrame(batches), dtype)
    assert_rows(
        grouped.applyInArrow(unpack_bucket, "number long, bucket int"),
        zip(numbers, buckets),
    )
