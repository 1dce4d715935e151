"""Multi-probe LSH (Lv et al., 2007) using 2-stable projections (Datar et al., 2004)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from changeflow.llm import arrays

# If this many probes per table do not reach the target recall, fall back to coarser buckets.
MAX_PROBES = 512

_HASH_COUNTS = range(24, 0, -2)
_BUCKET_WIDTH_FACTOR = 3.0


@dataclass(frozen=True)
class HashFamily:
    """The hash functions and probe sequence for a set of LSH tables.

    `projections` has shape (tables, hashes, dimensions) and is scaled to slots of width 1. A bucket
    key is the sum of its slot indices times `multipliers`, so moving to an adjacent slot adds or
    subtracts one multiplier. Each column of `perturbations` marks the boundaries one probe crosses.
    """

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def draw(
        cls, tables: int, hashes: int, dimensions: int, width: float
    ) -> "HashFamily":
        """Sample a random hash family. With zero hashes, all points map to a single bucket."""
        rng = np.random.default_rng(0)
        tables = tables if hashes else 1
        perturbation_sets = list(islice(generate_perturbation_sets(hashes), MAX_PROBES))
        perturbations = np.zeros((2 * hashes, len(perturbation_sets)), np.uint64)
        for probe, boundaries in enumerate(perturbation_sets):
            perturbations[list(boundaries), probe] = 1
        return cls(
            rng.standard_normal((tables, hashes, dimensions)) / width,
            rng.random((tables, hashes)),
            rng.integers(2**64, size=(tables, hashes), dtype=np.uint64),
            perturbations,
        )

    @property
    def tables(self) -> int:
        return self.shifts.shape[0]

    @property
    def hashes(self) -> int:
        return self.shifts.shape[1]

    @property
    def probes(self) -> int:
        return self.perturbations.shape[1]

    def coarser(self) -> "HashFamily":
        """Return a family that merges buckets by keeping the first third of each table's hashes."""
        reduced = HashFamily.draw(
            self.tables, self.hashes // 3, self.projections.shape[2], 1.0
        )
        prefix_slice = np.s_[: reduced.tables, : reduced.hashes]
        perturbations = reduced.perturbations[:, : 1 + reduced.hashes]
        return HashFamily(
            self.projections[prefix_slice],
            self.shifts[prefix_slice],
            reduced.multipliers,
            perturbations,
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in each table."""
        return self._key_of(self._positions(points))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most likely first."""
        positions = self._positions(queries)
        lower_distances = positions - np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate([lower_distances, 1 - lower_distances], axis=2), axis=2
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)
        key_deltas = np.take_along_axis(key_deltas[None], boundary_order, axis=2)
        return self._key_of(positions)[:, :, None] + key_deltas @ self.perturbations

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.projections, (1, 2)) + self.shifts

    def _key_of(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64).view(np.uint64)
        return (slots * self.multipliers).sum(axis=2) + arrays.mix64(
            np.arange(len(self.shifts))
        )


def generate_perturbation_sets(hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries to cross, by increasing expected squared distance from the query.

    Boundaries are indexed nearest first, so `b` and `2 * hashes - 1 - b` belong to the same slot
    and are mutually exclusive.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (hashes + 1) + near_costs)[::-1]]
    ).tolist()
    yield ()
    heap = [(costs[0], (0,))] if hashes else []
    while heap:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            yield boundaries
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            for candidate in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in candidate), candidate)
                )


def fit_family(
    queries: np.ndarray, targets: np.ndarray, tables: int, recall: float
) -> HashFamily:
    """Return the most selective family, with the fewest probes, reaching `recall` on the given pairs."""
    distance = np.quantile(np.linalg.norm(queries - targets, axis=1), recall)
    width = _BUCKET_WIDTH_FACTOR * max(distance, 1e-6)
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    for hashes in _HASH_COUNTS:
        family = HashFamily.draw(tables, hashes, queries.shape[1], width)
        probe_keys, target_keys = family.probe_keys(unique_queries), family.keys(
            targets
        )
        hits = np.array(
            [
                (probe_keys[q] == key[:, None]).any(0)
                for q, key in zip(query_indices, target_keys)
            ]
        )
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return replace(
                family,
                perturbations=family.perturbations[:, : meets_recall.argmax() + 1],
            )
    return HashFamily.draw(tables, 0, queries.shape[1], width)
