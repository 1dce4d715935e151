"""Exact substring deduplication across documents, using a distributed suffix array.

The suffix array is sharded by content. Each window of `min_bytes` bytes has an anchor (minimizer):
the minimum hash over its substrings of half that length, so equal windows have equal anchors.
Consecutive windows with the same anchor form a segment, which is shuffled to that anchor's shard
unless the anchor is unique in the corpus. Each shard sorts its suffixes with the difference-cover
algorithm and compares adjacent ones byte by byte. Hashes are only used for partitioning, so the
result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, crc32

from changeflow.llm.expressions import text_or_empty
from changeflow.llm.parcels import PACKED_RECORDS_SCHEMA, Exchange
from changeflow.llm.suffix_shards import (
    SEGMENT_COUNT_DTYPE,
    DEDUPLICATED_TEXTS_SCHEMA,
    HOT_LIST,
    SPAN_DTYPE,
    ShardedDeduplicator,
    hot_anchors,
    remove_spans,
)
from changeflow.llm.tables import store

# An anchor is a hot key once its count reaches this value or 8x the bucket count, whichever is larger.
# Each bucket holds about a million segments, so the hot list stays bounded at any corpus size.
MIN_HOT_COUNT = 10_000


def remove_duplicate_substrings(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that also occur in a document with a lower id.

    Returns `doc_id`, `n_bytes`, `removed` (maximal spans, as byte offsets `start` and exclusive
    `end`) and `kept` (the remaining UTF-8 bytes; a removal may split a character) for each row.

    Substrings are matched against the original input and never cross document boundaries. Null text
    is treated as empty, and very long texts are read in full. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input produces an empty result.
    """
    if not 16 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must lie between 16 and 10,000.")
    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    exchange = Exchange.sized_for(texts_df)
    dedup = ShardedDeduplicator(
        min_bytes, exchange, hot_count=max(MIN_HOT_COUNT, 8 * exchange.buckets)
    )
    texts_df = texts_df.withColumn("variant", crc32("text"))
    texts_df = texts_df.withColumn("home", exchange.home_of("doc_id", "variant"))

    # Sort so that a retried task produces exactly the same packed records.
    anchored_df = texts_df.sortWithinPartitions("doc_id", "variant").mapInArrow(
        dedup.anchor, PACKED_RECORDS_SCHEMA
    )
    by_anchor = exchange.deliver(anchored_df, SEGMENT_COUNT_DTYPE)
    repeated_df = store(
        by_anchor.applyInArrow(
            lambda group: dedup.keep_repeated(group), PACKED_RECORDS_SCHEMA
        )
    )
    is_hot_list = col("bucket") == HOT_LIST
    hot_keys = hot_anchors(repeated_df.filter(is_hot_list).toArrow())

    by_home = texts_df.groupBy("home")
    segments_df = by_home.cogroup(
        exchange.deliver(repeated_df.filter(~is_hot_list), SEGMENT_COUNT_DTYPE)
    ).applyInArrow(
        lambda texts, packed: dedup.cut_segments(texts, packed, hot_keys),
        PACKED_RECORDS_SCHEMA,
    )
    by_shard = exchange.deliver(segments_df, dedup.segment)
    spans_df = by_shard.applyInArrow(
        lambda group: dedup.find_spans(group), PACKED_RECORDS_SCHEMA
    )
    deduped_df = by_home.cogroup(exchange.deliver(spans_df, SPAN_DTYPE)).applyInArrow(
        remove_spans, DEDUPLICATED_TEXTS_SCHEMA
    )
    removed_spans = arrays_zip("starts", "ends").cast(
        "array<struct<start bigint, end bigint>>"
    )
    return deduped_df.select(
        "doc_id", "n_bytes", removed_spans.alias("removed"), "kept"
    )
