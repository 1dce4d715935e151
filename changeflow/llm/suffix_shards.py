"""Executor-side stages between the shuffles of `suffix_dedup`, each run on one bounded bucket."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from changeflow.llm import arrays
from changeflow.llm.difference_cover import suffix_array
from changeflow.llm.parcels import Exchange, make_records, pack_records, unpack_records

DEDUPLICATED_TEXTS_SCHEMA = "doc_id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary"
HOT_LIST = -1

_BYTES_PER_CHUNK = 1 << 16
_SEGMENTS_PER_SPLIT = 1 << 14
# A hot anchor's segments are sorted in chunks, each of which includes the anchor's earliest segments.
_SEGMENTS_PER_CHUNK = 1 << 10
_LEADING_SEGMENTS = 1 << 5
# Flags a single-window anchor, which is a hash of the entire window.
_WHOLE_WINDOW_FLAG = np.uint64(1 << 63)
_MAX_DOC_ID = 2**63 - 1
# After unique anchors are filtered out, this many bits per bucket make collisions rare. Collisions
# are harmless: the affected anchors are just sorted together.
_SHORT_ANCHOR_BITS = 21

# A location identifies a document (home bucket, id and checksum) and a byte offset within it.
_LOCATION_FIELDS = [
    ("home", "<i4"),
    ("document", "<i8"),
    ("variant", "<u4"),
    ("start", "<u4"),
]
_SEGMENT_FIELDS = [*_LOCATION_FIELDS, ("windows", "<u2"), ("anchor", "<u8")]
SEGMENT_COUNT_DTYPE = np.dtype([*_SEGMENT_FIELDS, ("count", "<u4")])
SPAN_DTYPE = np.dtype([*_LOCATION_FIELDS, ("size", "<u4")])


@dataclass(frozen=True)
class ShardedDeduplicator:
    """Stages that find the duplicate spans in each document, listed in execution order."""

    window: int
    exchange: Exchange
    hot_count: int

    @property
    def gram(self) -> int:
        return self.window // 2

    @property
    def max_windows(self) -> int:
        return self.window - self.gram + 1

    @property
    def width(self) -> int:
        return self.window + self.max_windows - 1

    @property
    def segment(self) -> np.dtype:
        """Dtype of a segment with its bytes, which are omitted for confirmed duplicates (`is_lost`)."""
        return np.dtype(
            [*_SEGMENT_FIELDS, ("is_lost", "?"), ("bytes", "u1", self.width)]
        )

    def anchor(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each anchor's partial count and first segment to the anchor's bucket.

        The remaining segments are already known to have a repeated anchor, so any bucket can handle them.
        """
        for batch in arrays.split_text_batches(batches):
            data, offsets = arrays.text_bytes(batch["text"])
            segments, starts = self._stretches(batch, data, offsets)
            self._count_anchors(segments, data, starts)
            anchor_buckets = self.exchange.bucket_of(segments["anchor"])
            buckets = np.where(segments["count"] > 0, anchor_buckets, segments["home"])
            yield from self.exchange.send(
                segments, buckets, batch["home"][0]
            ).to_batches()

    def keep_repeated(self, parcels: pa.Table) -> pa.Table:
        """Route segments with non-unique anchors to their home buckets and emit the hot anchors."""
        segments = unpack_records(parcels, SEGMENT_COUNT_DTYPE)
        order = np.argsort(segments["anchor"])
        counts = segments["count"][order].astype(np.int64)
        is_run_start = arrays.run_start_mask(segments["anchor"][order])
        totals = arrays.reduce_over_runs(np.add, counts, is_run_start)
        key_space_size = self.exchange.buckets << _SHORT_ANCHOR_BITS
        segments["anchor"] = arrays.mix64(segments["anchor"]) % key_space_size
        repeated = segments.take(np.sort(order[(counts == 0) | (totals > 1)]))
        hot_records = segments.take(order[is_run_start & (totals >= self.hot_count)])
        packed = self.exchange.send(repeated, repeated["home"], parcels["bucket"][0])
        return pa.concat_tables(
            [packed, pack_records(hot_records, np.full(len(hot_records), HOT_LIST))]
        )

    def cut_segments(
        self, texts: pa.Table, parcels: pa.Table, hot_keys: np.ndarray
    ) -> pa.Table:
        """Extract each segment's bytes and route them to its shard.

        To reduce skew, suffixes of hot anchors are sorted locally first, which resolves windows that
        occur in an earlier document in this bucket. Their remaining windows are shuffled individually.
        """
        metadata = unpack_records(parcels, SEGMENT_COUNT_DTYPE)
        # Sort by length so that the padding of short segments is contiguous and takes no space when packed.
        metadata = metadata.take(np.argsort(metadata["windows"], kind="stable"))
        data, offsets = arrays.text_bytes(texts["text"].combine_chunks())
        fields = {name: metadata[name] for name, _ in _SEGMENT_FIELDS}
        segments = make_records(self.segment, len(metadata), **fields)
        self._fill(
            segments,
            data,
            offsets[_find_document_rows(texts, metadata)] + metadata["start"],
        )

        is_hot = np.isin(segments["anchor"], hot_keys)
        hot_segments = segments.compress(is_hot)
        source_bucket = texts["home"][0]
        is_duplicate = self._repeats(hot_segments, np.ones(len(hot_segments), bool))
        duplicates = self._lost_parts(hot_segments, is_duplicate)
        outputs = [
            self._send(part, source_bucket)
            for part in (segments.compress(~is_hot), duplicates)
        ]
        for start in range(0, len(hot_segments), _SEGMENTS_PER_SPLIT):
            split = slice(start, start + _SEGMENTS_PER_SPLIT)
            outputs.append(
                self._send(
                    self._single_windows(hot_segments[split], ~is_duplicate[split]),
                    source_bucket,
                )
            )
        return pa.concat_tables(outputs)

    def find_spans(self, parcels: pa.Table) -> pa.Table:
        """Find the duplicate span of each segment in a shard and route it to its home bucket."""
        segments = unpack_records(parcels, self.segment)
        candidates = segments.compress(~segments["is_lost"])
        is_duplicate = self._repeats(
            candidates, candidates["anchor"] >= _WHOLE_WINDOW_FLAG
        )
        duplicates = np.concatenate(
            [segments[segments["is_lost"]], self._lost_parts(candidates, is_duplicate)]
        )
        fields = {name: duplicates[name] for name, _ in _LOCATION_FIELDS}
        spans = make_records(
            SPAN_DTYPE, len(duplicates), size=self._sizes(duplicates), **fields
        )
        return self.exchange.send(spans, spans["home"], parcels["bucket"][0])

    def _stretches(
        self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the batch's texts into segments and return them with their start offsets in `data`."""
        anchors = np.zeros(len(data) + 1, np.uint64)
        for start in range(0, len(data) - self.window + 1, _BYTES_PER_CHUNK):
            min_hashes = self._least_hashes(
                data[start : start + _BYTES_PER_CHUNK + self.window - 1]
            )
            anchors[start : start + len(min_hashes)] = min_hashes

        window_ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = arrays.run_start_mask(anchors)
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        # In periodic text, a run of the same anchor can exceed the maximum segment length.
        segments_per_run = -(-np.diff(boundaries) // self.max_windows)
        starts = np.repeat(
            boundaries[:-1], segments_per_run
        ) + self.max_windows * arrays.concat_ranges(0, segments_per_run)
        window_counts = np.diff(starts, append=len(data))
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[rows]
        starts, rows = starts[in_bounds], rows[in_bounds]
        segments = make_records(
            SEGMENT_COUNT_DTYPE,
            len(starts),
            home=batch["home"].to_numpy()[rows],
            document=_document_sort_keys(batch)[rows],
            variant=batch["variant"].to_numpy()[rows],
            start=starts - offsets[rows],
            windows=window_counts[in_bounds],
            anchor=anchors[starts],
        )
        return segments, starts

    def _count_anchors(
        self, segments: np.ndarray, data: np.ndarray, starts: np.ndarray
    ) -> None:
        """Set `count` in place, using distinct segments per document as a repeated anchor's sort cost."""
        order = np.argsort(segments["anchor"])
        is_run_start = arrays.run_start_mask(segments["anchor"][order])
        is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
        rows = order[is_repeated]
        groups = (np.cumsum(is_run_start) - 1)[is_repeated]
        hashes = arrays.hash_spans(
            data, starts[rows], self._sizes(segments)[rows].astype(int)
        )
        hashes += arrays.mix64(segments["document"][rows])
        distinct_counts = np.bincount(
            groups[np.unique(hashes, return_index=True)[1]], None, is_run_start.sum()
        )
        segments["count"][order[is_run_start]] = 1 + distinct_counts

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor (minimum n-gram hash) of every window in `data`."""
        words = arrays.sliding_uint64(data).copy()
        hashes = np.zeros(len(data) - self.gram + 1, np.uint64)
        for shift in _word_offsets(self.gram):
            hashes += words[shift : shift + len(hashes)]
            hashes ^= hashes >> np.uint64(32)
            hashes *= arrays.GOLDEN_RATIO_64
        covered = 1
        while step := min(covered, self.max_windows - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _fill(self, segments: np.ndarray, data: np.ndarray, starts: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(self.width, np.uint8)])
        in_bounds = (
            np.arange(self.width, dtype=np.uint16) < self._sizes(segments)[:, None]
        )
        segments["bytes"] = sliding_window_view(padded, self.width)[starts] * in_bounds

    def _sizes(self, segments: np.ndarray) -> np.ndarray:
        return segments["windows"] + (self.window - 1)

    def _digests(self, segments: np.ndarray) -> np.ndarray:
        digests = segments["windows"].astype(np.uint64)
        for shift in _word_offsets(self.width):
            words = segments["bytes"][:, shift : shift + 8].view("<u8")
            digests = arrays.mix64(digests) + words[:, 0]
        return arrays.mix64(digests)

    def _lost_parts(self, segments: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        """Trim segments to their duplicate windows, which all overlap and so form one span per segment."""
        has_duplicate = is_duplicate.any(axis=1)
        duplicates = segments.compress(has_duplicate)
        first_window = is_duplicate[has_duplicate].argmax(axis=1)
        duplicates["start"] = duplicates["start"] + first_window
        duplicates["windows"] = (
            self.max_windows
            - is_duplicate[has_duplicate, ::-1].argmax(axis=1)
            - first_window
        )
        duplicates["is_lost"], duplicates["bytes"], duplicates["anchor"] = True, 0, 0
        return duplicates

    def _single_windows(
        self, segments: np.ndarray, is_selected: np.ndarray
    ) -> np.ndarray:
        """Explode the selected windows into one segment each, anchored by a hash of the entire window."""
        is_window = np.arange(self.max_windows) < segments["windows"][:, None]
        rows, windows = np.nonzero(is_selected & is_window)
        exploded = segments.take(rows)
        exploded["start"], exploded["windows"] = exploded["start"] + windows, 1
        self._fill(exploded, segments["bytes"].ravel(), self.width * rows + windows)
        exploded["anchor"] = self._digests(exploded) | _WHOLE_WINDOW_FLAG
        return exploded

    def _send(self, segments: np.ndarray, source_bucket: pa.Scalar) -> pa.Table:
        anchor_buckets = self.exchange.bucket_of(segments["anchor"])
        shards = np.where(segments["is_lost"], segments["home"], anchor_buckets)
        return self.exchange.send(segments, shards, source_bucket)

    def _repeats(self, segments: np.ndarray, is_splittable: np.ndarray) -> np.ndarray:
        """Return a (segment, window) mask of the windows that suffix sorting finds in an earlier document."""
        distinct_rows, inverse = self._twins(segments)
        segments = segments.take(distinct_rows)
        is_duplicate = np.zeros((len(segments), self.max_windows), bool)
        for rows in self._portions(segments, is_splittable[distinct_rows]):
            segment_idx, window_idx = self._repeated_windows(segments.take(rows))
            is_duplicate[rows[segment_idx], window_idx] = True
        return is_duplicate[inverse]

    def _twins(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate identical segments within a document, since they produce the same result.

        Returns the row indices of the distinct segments and an inverse index mapping each row to one.
        """
        rows = np.argsort(self._digests(segments) + arrays.mix64(segments["document"]))
        is_run_start = arrays.run_start_mask(segments["document"][rows])
        is_run_start |= arrays.run_start_mask(segments["windows"][rows])
        ties = np.flatnonzero(~is_run_start)
        is_run_start[ties] = (
            segments["bytes"][rows[ties]] != segments["bytes"][rows[ties - 1]]
        ).any(1)
        inverse = np.empty(len(rows), np.int64)
        inverse[rows] = np.cumsum(is_run_start) - 1
        return rows[is_run_start], inverse

    def _portions(
        self, segments: np.ndarray, is_splittable: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the rows with non-unique anchors in cache-sized chunks, keeping each anchor's rows together.

        `is_splittable` marks anchors that can span chunks without missing duplicates: either all their
        windows are equal, or their unmatched windows will be sorted again later.
        """
        rows = np.argsort(segments["anchor"])
        starts = np.flatnonzero(arrays.run_start_mask(segments["anchor"][rows]))
        counts = np.diff(starts, append=len(rows))
        is_split = is_splittable[rows[starts]] & (counts > _SEGMENTS_PER_CHUNK)
        for start, count in zip(starts[is_split], counts[is_split]):
            anchor_rows = rows[start : start + count]
            anchor_rows = anchor_rows[np.argsort(segments["document"][anchor_rows])]
            leading, remaining = np.split(anchor_rows, [_LEADING_SEGMENTS])
            for chunk in np.array_split(remaining, count // _SEGMENTS_PER_CHUNK):
                yield np.concatenate([leading, chunk])

        is_unsplit = ~is_split & (counts > 1)
        rows = rows[np.repeat(is_unsplit, counts)]
        counts = counts[is_unsplit]
        offsets = arrays.sizes_to_offsets(counts)
        for start, end in arrays.chunk_by_size(counts * self.width, _BYTES_PER_CHUNK):
            yield rows[offsets[start] : offsets[end]]

    def _repeated_windows(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment and window indices of windows that also occur in an earlier document."""
        sizes = self._sizes(segments).astype(np.int64) + 1
        segment_idx = np.repeat(np.arange(len(sizes)), sizes)
        window_idx = arrays.concat_ranges(0, sizes)
        data = np.pad(segments["bytes"], ((0, 0), (0, 1)))[segment_idx, window_idx]
        symbols = data.astype(np.int64) + 1
        symbols[np.cumsum(sizes) - 1] = 257 + np.arange(len(sizes))

        suffixes = suffix_array(symbols)
        suffixes = suffixes[(window_idx < segments["windows"][segment_idx])[suffixes]]
        words = arrays.sliding_uint64(data)
        is_run_start = np.zeros(len(suffixes), bool)
        for shift in _word_offsets(self.window):
            is_run_start |= arrays.run_start_mask(words[suffixes + shift])
        doc_ids = segments["document"][segment_idx[suffixes]]
        duplicates = suffixes[
            doc_ids > arrays.reduce_over_runs(np.minimum, doc_ids, is_run_start)
        ]
        return segment_idx[duplicates], window_idx[duplicates]


def hot_anchors(hot_list: pa.Table) -> np.ndarray:
    """Extract the anchors from the packed records of the `HOT_LIST` bucket."""
    return unpack_records(hot_list, SEGMENT_COUNT_DTYPE)["anchor"]


def remove_spans(texts: pa.Table, parcels: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent duplicate spans and remove them from each text."""
    spans = unpack_records(parcels, SPAN_DTYPE)
    data, offsets = arrays.text_bytes(texts["text"].combine_chunks())
    rows = _find_document_rows(texts, spans)
    starts = offsets[rows] + spans["start"]
    order = np.argsort(starts)
    rows, starts = rows[order], starts[order]
    max_ends = np.maximum.accumulate(starts + spans["size"][order])
    is_span_start = arrays.run_start_mask(rows)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]

    run_lengths = np.diff(
        np.stack([starts, ends], 1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduped_texts = [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in pairwise(offsets)
    ]
    counts = np.bincount(rows, minlength=len(texts))
    result = pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "starts": arrays.list_array(starts - offsets[rows], counts),
            "ends": arrays.list_array(ends - offsets[rows], counts),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )
    doc_keys = {
        "document": _document_sort_keys(texts),
        "variant": texts["variant"].to_numpy(),
    }
    return result.take(_find_document_rows(texts, doc_keys))


def _word_offsets(size: int) -> list[int]:
    """Return the offsets of the 8-byte words that together cover `size` bytes."""
    return [*range(0, size - 8, 8), size - 8]


def _document_sort_keys(texts: pa.Table | pa.RecordBatch) -> np.ndarray:
    return texts["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _text_keys(doc_ids: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return arrays.mix64(doc_ids) + checksums.astype(np.uint64)


def _find_document_rows(texts: pa.Table, locations: np.ndarray | dict) -> np.ndarray:
    """Return the index of the first row in `texts` that matches each location's document."""
    keys = _text_keys(_document_sort_keys(texts), texts["variant"].to_numpy())
    keys, rows = np.unique(keys, return_index=True)
    return rows[
        np.searchsorted(keys, _text_keys(locations["document"], locations["variant"]))
    ]
