"""An R-tree over count vectors, and the set similarity join that one task runs with it.

A set's shingles are hashed into groups, and the group counts make a point. Two sets share at most
the sum of their coordinate minima, and the upper corner of a box bounds that sum for all its sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from changeflow.llm import arrays

FANOUT = 16


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Whether two sets with this overlap and summed size are similar; for arrays and columns."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The boxes of one level: their upper corners, and the sizes of their smallest sets."""

    corners: np.ndarray
    min_sizes: np.ndarray


class CountTree:
    """A bulk-loaded R-tree. Box `i` holds the `FANOUT` boxes from `i * FANOUT` one level down."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack([points, sizes]), np.arange(len(sizes))
        )
        self._levels = [_TreeLevel(points[self._order], sizes[self._order])]
        while len((level := self._levels[0]).corners) > 1:
            starts = np.arange(0, len(level.corners), FANOUT)
            corners = np.maximum.reduceat(level.corners, starts)
            self._levels.insert(
                0, _TreeLevel(corners, np.minimum.reduceat(level.min_sizes, starts))
            )

    def search(
        self, point: np.ndarray, size: int, threshold: Fraction, is_wanted: np.ndarray
    ) -> np.ndarray:
        """The wanted sets whose overlap bound with the given set reaches the threshold."""
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(level.corners)]
            if level is self._levels[-1]:
                boxes = boxes[is_wanted[self._order[boxes]]]
            bounds = np.minimum(level.corners[boxes], point).sum(axis=1)
            boxes = boxes[
                meets_jaccard_threshold(
                    bounds, size + level.min_sizes[boxes], threshold
                )
            ]
        return self._order[boxes]


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Put close points side by side, by halving along the widest coordinate at box borders."""
    if len(rows) <= FANOUT:
        return rows
    widest = np.ptp(points[rows], axis=0).argmax()
    rows = rows[np.argsort(points[rows, widest], kind="stable")]
    half = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [_bulk_load_order(points, part) for part in (rows[:half], rows[half:])]
    )


def merge_similar(
    shingles: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    classes: np.ndarray,
    is_probe: np.ndarray,
    threshold: Fraction,
    groups: int,
) -> np.ndarray:
    """Merge the classes of similar sets, and return each set's class afterwards.

    Set `i` has `sizes[i]` shingles, of which the next `counts[i]` of `shingles` may be shared. The
    probes are joined with the other sets, or with each other if there are no others. Pairs that
    are already in one class are not looked at.
    """
    offsets = arrays.sizes_to_offsets(counts)
    owners = np.repeat(np.arange(len(counts)), counts)
    points = np.bincount(
        owners * groups + shingles % groups, minlength=len(counts) * groups
    )
    points = points.reshape(-1, groups).astype(np.int32)
    tree = CountTree(points, sizes)
    distinct, codes = np.unique(shingles, return_inverse=True)
    in_probe = np.zeros(len(distinct), bool)

    classes = classes.copy()
    is_open = is_probe.copy() if is_probe.all() else ~is_probe
    for probe in np.flatnonzero(is_probe):
        is_open[probe] = False
        is_wanted = is_open & (classes != classes[probe])
        if not is_wanted.any():
            continue
        found = tree.search(points[probe], sizes[probe], threshold, is_wanted)
        own = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[own] = True
        is_common = in_probe[codes[arrays.concat_ranges(offsets[found], counts[found])]]
        in_probe[own] = False
        overlaps = np.add.reduceat(
            is_common, arrays.sizes_to_offsets(counts[found])[:-1], dtype=np.int64
        )
        similar = found[
            meets_jaccard_threshold(overlaps, sizes[probe] + sizes[found], threshold)
        ]
        if len(similar):
            merged = classes[np.append(similar, probe)]
            classes[np.isin(classes, merged)] = merged.min()
    return classes
