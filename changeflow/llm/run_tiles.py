"""Task-local run detection for the tiles of `periodic_runs` (based on Main and Lorentz, 1984).

A word *matches* at period q if it equals the word q positions later. Each tile searches the period
range `[low, 2 * low)`. It has a boundary every `stride` words, close enough that every run's
matches span at least one. At each boundary, two Z-functions give the forward and backward match
lengths for all periods at once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from changeflow.llm import arrays

WORD_BYTES = 4
# Sentinel that never matches a word.
_GAP = -1


def solve_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the match ranges around each tile's boundaries: `doc_key`, `period`, `start`, `end`.

    A tile's `words` start at word index `first` of the document. The tile processes the boundaries
    in `[core_start, core_end)`.
    """
    for batch in batches:
        data, offsets = arrays.text_bytes(batch["words"])
        offsets = offsets // WORD_BYTES
        min_periods, strides, tile_starts, core_starts, core_ends = (
            batch[name].to_numpy()
            for name in ("low", "stride", "first", "core_start", "core_end")
        )
        padding = int((2 * min_periods + strides).max(initial=0))
        words = np.pad(data.view(np.int32), (0, padding), constant_values=_GAP)

        fragments = []
        for min_period in np.unique(min_periods).tolist():
            tiles = np.flatnonzero(min_periods == min_period)
            stride = int(strides[tiles[0]])
            boundary_counts = -((core_starts - core_ends)[tiles] // stride)
            tiles = np.repeat(tiles, boundary_counts)
            shifts = offsets[tiles] - tile_starts[tiles]
            boundaries = (
                shifts
                + core_starts[tiles]
                + stride * arrays.concat_ranges(0, boundary_counts)
            )
            for i in _find_candidate_boundaries(
                words, boundaries, min_period, stride
            ).tolist():
                tile, boundary = tiles[i], boundaries[i]
                before = words[max(boundary - stride, offsets[tile]) : boundary]
                after = words[
                    boundary : min(
                        boundary + stride + 2 * min_period, offsets[tile + 1]
                    )
                ]
                position = boundary - shifts[i]
                for period, left_len, right_len in _find_match_extents(
                    before.tolist(), after.tolist(), min_period, stride
                ):
                    fragments.append(
                        (tile, period, position - left_len, position + right_len)
                    )

        tiles, *values = np.array(fragments, np.int64).reshape(-1, 4).T
        columns = [batch["doc_key"].take(tiles), *values]
        yield pa.record_batch(columns, ["doc_key", "period", "start", "end"])


def z_function(symbols: list[int], count: int) -> list[int]:
    """Return the common prefix length between `symbols` and each of its first `count` suffixes."""
    size = len(symbols)
    z_values, left, right = [size], 0, 0
    for start in range(1, min(count, size)):
        length = min(right - start, z_values[start - left]) if start < right else 0
        while start + length < size and symbols[length] == symbols[start + length]:
            length += 1
        z_values.append(length)
        if start + length > right:
            left, right = start, start + length
    return z_values


def _find_candidate_boundaries(
    words: np.ndarray, boundaries: np.ndarray, min_period: int, stride: int
) -> np.ndarray:
    """Return the indices of boundaries that may lie within `stride` consecutive matches.

    There are no false negatives: the word at such a boundary must match, as must every word within
    half a stride on at least one side.
    """
    shifted_words = sliding_window_view(words, min_period)[boundaries + min_period]
    candidates, periods = np.nonzero(shifted_words == words[boundaries, None])
    positions, periods = boundaries[candidates], periods + min_period
    offsets = np.unique(np.linspace(0, stride // 2, 4).astype(int))

    def all_match(probes: np.ndarray) -> np.ndarray:
        return (words[probes] == words[probes + periods[:, None]]).all(axis=1)

    return np.unique(
        candidates[
            all_match(positions[:, None] + offsets)
            | all_match(positions[:, None] - offsets)
        ]
    )


def _find_match_extents(
    before: list[int], after: list[int], min_period: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(period, left_len, right_len)` for periods with `stride` matches around a boundary.

    Match lengths are capped at `stride`, since the adjacent boundary covers the rest. Multiples of
    a shorter period are skipped and left to the tiles that search that period.
    """
    period_limit = min(2 * min_period, len(after))
    forward_z = z_function(after, period_limit)
    reversed_words = [*before[::-1], _GAP, *after[:period_limit][::-1], *before[::-1]]
    origin = len(before) + 1 + period_limit
    backward_z = z_function(reversed_words, origin - min_period + 1)
    shortest_period = 1
    for period in range(min_period, period_limit):
        left_len = backward_z[origin - period]
        right_len = min(forward_z[period], stride)
        if right_len and left_len + right_len >= stride:
            while shortest_period + forward_z[shortest_period] < period:
                shortest_period += 1
            if shortest_period == period or period % shortest_period:
                yield period, left_len, right_len
