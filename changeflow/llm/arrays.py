"""NumPy building blocks for working on a whole batch of texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and sizes, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for each value that differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def reduce_over_runs(
    function: np.ufunc, values: np.ndarray, opens: np.ndarray
) -> np.ndarray:
    """Reduce the values of each run, and give the result to all its members."""
    return function.reduceat(values, np.flatnonzero(opens))[np.cumsum(opens) - 1]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive portions that pass `limit` by no more than their last item."""
    cuts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*cuts.tolist(), len(sizes)])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their `text`, which keeps the working arrays small."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def release_freed_memory() -> None:
    """Return what earlier tasks of a reused worker have freed, but its allocators still hold."""
    pa.default_memory_pool().release_unused()
    # This trims the C heap, from which NumPy allocates.
    pa.system_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts in one array, and the offsets of the texts in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one integer. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes."""
    chunks = (sizes + 7) // 8
    before = 8 * concat_ranges(0, chunks)
    left = np.repeat(sizes, chunks) - before
    values = sliding_uint64(data)[np.repeat(starts, chunks) + before]
    values <<= (8 * np.maximum(8 - left, 0)).astype(np.uint64)
    values = mix64(mix64(values) + left.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(values, sizes_to_offsets(chunks)[:-1])


def hash_fields(
    data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all non-empty fields between separators, and each text's number of them."""
    is_border = np.zeros(len(data) + 1, bool)
    is_border[1:-1] = is_separator[1:] != is_separator[:-1]
    is_border[offsets] = True
    borders = np.flatnonzero(is_border)
    is_field = ~is_separator[borders[:-1]]
    starts = borders[:-1][is_field]
    sizes = np.diff(borders)[is_field]
    return hash_spans(data, starts, sizes), np.diff(np.searchsorted(starts, offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`hash_fields` for the words between ASCII white space, with A-Z in lower case."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return hash_fields(
        data, offsets, (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    )


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow list column from consecutive groups of values."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def list_values(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `list_array`."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), sizes
