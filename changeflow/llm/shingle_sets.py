"""Build per-document word shingle sets and prefix filters for a set similarity join."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.llm import arrays
from changeflow.llm.expressions import document_key, text_or_empty
from changeflow.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    Exchange,
    make_records,
    unpack_records,
)

# Key bits per bucket. Each bucket holds roughly a million shingles.
_KEY_BITS = 28
_SHINGLE_COUNT_DTYPE = np.dtype([("key", "<u8"), ("home", "<i4"), ("documents", "<u4")])
_DOC_KEY_SCHEMA = "struct<doc_id bigint, text_hash bigint not null>"
_SETS_SCHEMA = f"""
    doc_key {_DOC_KEY_SCHEMA}, size bigint, digest binary, shared array<bigint>, prefix array<bigint>,
    commonness bigint
"""


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with `doc_key` and the `size` of its set of 64-bit shingle hashes.

    Shingles are ordered by ascending document frequency. Under that order, the prefixes of two
    similar sets must overlap. If a prefix shingle also occurs in another document, the row includes:

    - `digest`: a hash that identifies the full set (null for all other sets).
    - `shared`: the shingles that may occur in other documents.
    - `prefix`: the shared shingles that fall within the prefix.
    - `commonness`: the document frequency of the rarest shingle.
    """
    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    exchange = Exchange.sized_for(texts_df)
    shingler = _Shingler(shingle_size, threshold, exchange)
    keyed_df = texts_df.select(
        document_key().cast(_DOC_KEY_SCHEMA).alias("doc_key"), "text"
    )
    by_home = keyed_df.withColumn("home", exchange.home_of("doc_key")).groupBy("home")
    partial_counts_df = by_home.applyInArrow(
        lambda texts: shingler.tally(texts), PACKED_RECORDS_SCHEMA
    )
    by_shingle = exchange.deliver(partial_counts_df, _SHINGLE_COUNT_DTYPE)
    totals_df = by_shingle.applyInArrow(
        lambda packed: shingler.shared_totals(packed), PACKED_RECORDS_SCHEMA
    )
    return by_home.cogroup(
        exchange.deliver(totals_df, _SHINGLE_COUNT_DTYPE)
    ).applyInArrow(
        lambda texts, packed: shingler.reduce_sets(texts, packed), _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _Shingler:
    """Executor-side stages of the shingling pipeline, listed in execution order."""

    words: int
    threshold: Fraction
    exchange: Exchange

    def tally(self, texts: pa.Table) -> pa.Table:
        """Compute each shingle's partial document count and route it to the shingle's bucket."""
        batches = arrays.split_text_batches(texts.to_batches())
        keys = np.concatenate(
            [self._keys(self._sets(batch["text"])[0]) for batch in batches]
        )
        keys, counts = np.unique(keys, return_counts=True)
        home = texts["home"][0]
        partial_counts = make_records(
            _SHINGLE_COUNT_DTYPE,
            len(keys),
            key=keys,
            home=home.as_py(),
            documents=counts,
        )
        return self.exchange.send(
            partial_counts, (keys >> np.uint64(_KEY_BITS)).astype(np.int32), home
        )

    def shared_totals(self, packed: pa.Table) -> pa.Table:
        """Sum partial counts and route the totals of non-unique shingles to their source buckets."""
        records = unpack_records(packed, _SHINGLE_COUNT_DTYPE)
        order = np.argsort(records["key"], kind="stable")
        counts = records["documents"][order].astype(np.int64)
        totals = arrays.reduce_over_runs(
            np.add, counts, arrays.run_start_mask(records["key"][order])
        )
        records["documents"][order] = np.minimum(totals, 2**32 - 1)
        shared = records.compress(records["documents"] > 1)
        return self.exchange.send(shared, shared["home"], packed["bucket"][0])

    def reduce_sets(self, texts: pa.Table, packed: pa.Table) -> pa.Table:
        """Build each document's output row from the corpus-wide frequencies of its shingles."""
        totals = unpack_records(packed, _SHINGLE_COUNT_DTYPE)
        totals = totals.take(np.argsort(totals["key"], kind="stable"))
        lookup_keys = np.append(totals["key"], np.uint64(2**64 - 1))
        counts = np.append(totals["documents"], 1)
        rows = []
        for batch in arrays.split_text_batches(texts.to_batches()):
            shingles, sizes = self._sets(batch["text"])
            keys = self._keys(shingles)
            signed_hashes = shingles.view(np.int64)
            indices = np.searchsorted(lookup_keys, keys)
            frequencies = np.where(lookup_keys[indices] == keys, counts[indices], 1)
            for start, end in pairwise(arrays.sizes_to_offsets(sizes).tolist()):
                rows.append(
                    self._reduce(signed_hashes[start:end], frequencies[start:end])
                )
        types = {
            "size": pa.int64(),
            "digest": pa.binary(),
            "shared": pa.list_(pa.int64()),
            "prefix": pa.list_(pa.int64()),
            "commonness": pa.int64(),
        }
        columns = {
            name: pa.array(values, types[name])
            for name, values in zip(types, zip(*rows))
        }
        return pa.table({"doc_key": texts["doc_key"], **columns})

    def _reduce(self, shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        size, is_shared = len(shingles), frequencies > 1
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        shared = shingles[is_shared]
        if not size or len(shared) < min_overlap:
            return size, None, None, None, None
        by_frequency = shared[np.argsort(frequencies[is_shared], kind="stable")]
        prefix = by_frequency[: len(shared) - min_overlap + 1]
        return (
            size,
            hashlib.sha256(shingles).digest()[:16],
            shared,
            prefix,
            frequencies.min(),
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the count per text."""
        word_hashes, lengths = arrays.hash_words(texts)
        counts = np.maximum(lengths - self.words + 1, np.minimum(lengths, 1))
        starts = arrays.concat_ranges(arrays.sizes_to_offsets(lengths)[:-1], counts)
        word_counts = np.repeat(lengths, counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.words):
            shingles *= arrays.GOLDEN_RATIO_64
            shingles += word_hashes.take(starts + step, mode="clip") * (
                word_counts > step
            )
        shingles = arrays.mix64(shingles)
        offsets = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = arrays.run_start_mask(shingles)
        is_run_start[offsets[:-1][counts > 0]] = True
        return shingles[is_run_start], np.diff(
            arrays.sizes_to_offsets(is_run_start)[offsets]
        )

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Map shingle hashes to short aggregation keys. Collisions only overestimate frequencies."""
        return shingles // np.uint64(2**64 // (self.exchange.buckets << _KEY_BITS) + 1)
