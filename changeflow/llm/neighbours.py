"""Approximate maximum inner product search using multi-probe p-stable LSH.

Adding one coordinate maps all vectors onto a sphere, where maximizing the inner product is
equivalent to minimizing distance. Each row is hashed once and assigned to one bucket per hash
table. A query is routed only to the non-empty buckets it probes, where candidates are scored
exactly, and the top matches are then merged across buckets. Buckets are partitioned into *cells*
of bounded size, and skewed buckets are salted across several cells.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)

from changeflow.llm import arrays
from changeflow.llm.multiprobe import HashFamily, fit_family
from changeflow.llm.tables import broadcast_if_small, store
from changeflow.operators.joins import union_by_name

# Target cell size in vector components. Buckets larger than BUCKET_FRACTION of a cell are split.
COMPONENTS_PER_CELL = 1 << 20
BUCKET_FRACTION = 1 / 4
_MIN_ROW_COMPONENTS = 64
_ROWS_PER_CHUNK = 256
_MATCHES_SCHEMA = "query bigint, vec_id bigint, score double"


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    tuning_queries: int = 200,
    scored_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query by inner product.

    Both inputs need `vec_id` and `embedding` columns. The result has `query_id`, a 1-based `rank`,
    `vec_id` and the exact `score`. Slot width, hash count and probe count are tuned to reach
    `recall` against an exact search on at most `tuning_queries` queries. Only queries with too few
    matches across all their buckets are retried with coarser buckets. `scored_pairs` counts the
    inner products computed after tuning.

    A query never matches its own id, and ties are broken by the smaller id. Rows are dropped if
    their id is null, or their vector is null, zero, or has a null or non-finite component. Short
    vectors are zero-padded, and duplicate ids keep only their highest score. Other columns are
    ignored, and empty input returns an empty result.
    """
    index = _Index.over(embeddings, k)
    valid_queries = _filter_valid_vectors(queries)
    query_vectors = pending = _deduplicate_query_vectors(valid_queries)
    sample = store(query_vectors.orderBy(xxhash64("embedding")).limit(tuning_queries))
    family = index.tune(sample, tables, recall)
    results = []
    while not results or not pending.isEmpty():
        results.append(index.search(pending, family, scored_pairs))
        if not family.hashes:
            break
        completed = results[-1].filter(col("rank") == min(index.wanted, index.size))
        pending = store(pending.join(completed, "query", "left_anti"))
        family = family.coarser()
    return _expand_results_to_queries(
        valid_queries, query_vectors, union_by_name(results), k
    )


def exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Run a brute-force search, to measure the recall of `nearest_neighbours` on a few queries."""
    index = _Index.over(embeddings, k)
    valid_queries = _filter_valid_vectors(queries)
    query_vectors = _deduplicate_query_vectors(valid_queries)
    return _expand_results_to_queries(
        valid_queries, query_vectors, index.search(query_vectors, index.one_bucket()), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, and add their L2 `norm`."""
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows = df.select(
        col("vec_id").cast("bigint"), "embedding", sqrt(squared_norm).alias("norm")
    )
    return rows.filter(
        isnotnull("vec_id") & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _deduplicate_query_vectors(queries: DataFrame) -> DataFrame:
    """Assign one `query` id per distinct vector, so that duplicates are searched only once."""
    query_vectors = queries.drop("vec_id").distinct()
    return store(query_vectors.withColumn("query", monotonically_increasing_id()))


def _expand_results_to_queries(
    queries: DataFrame, query_vectors: DataFrame, results: DataFrame, k: int
) -> DataFrame:
    query_ids = queries.join(query_vectors, "embedding").select(
        col("vec_id").alias("query_id"), "query"
    )
    neighbours = query_ids.join(results, "query").filter(
        col("vec_id") != col("query_id")
    )
    return _top_k_per_query(neighbours, "query_id", k)


def _top_k_per_query(found: DataFrame, query: str, count: int) -> DataFrame:
    deduplicated = found.groupBy(query, "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(Window.partitionBy(query).orderBy(desc("score"), "vec_id"))
    return deduplicated.select(query, rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


@dataclass(frozen=True)
class _Index:
    """Indexed vectors and their statistics. `wanted` counts matches per query, including itself."""

    rows: DataFrame
    size: int
    dimensions: int
    radius: float
    wanted: int

    @classmethod
    def over(cls, embeddings: DataFrame, k: int) -> "_Index":
        """Build an index that keeps the `k + 1` smallest ids of each distinct vector.

        Duplicate vectors tie on score, so the remaining ids can never appear in a result.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        duplicate_rank = dense_rank().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = (
            _filter_valid_vectors(embeddings)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
        )
        rows = store(
            rows.drop("copy").withColumn("serial", monotonically_increasing_id())
        )
        stats = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max("norm"))
        size, dimensions, radius = stats.first()
        return cls(rows, size, dimensions or 1, radius or 1.0, k + 1)

    def one_bucket(self) -> HashFamily:
        return HashFamily.draw(
            tables=1, hashes=0, dimensions=self.dimensions + 1, width=1.0
        )

    def tune(self, sample: DataFrame, tables: int, recall: float) -> HashFamily:
        """Fit the hash functions to a bounded sample of queries and their exact neighbours."""
        ground_truth = self.search(sample, self.one_bucket())
        targets = self.rows.select("vec_id", col("embedding").alias("target"))
        pairs = targets.join(broadcast(ground_truth), "vec_id").dropDuplicates(
            ["query", "vec_id"]
        )
        pairs = pairs.join(broadcast(sample), "query").toArrow()
        if not len(pairs):
            return self.one_bucket()
        queries = _project_to_unit_sphere(
            pairs["embedding"], pairs["norm"].to_numpy(), self.dimensions
        )
        targets = _project_to_unit_sphere(pairs["target"], self.radius, self.dimensions)
        return fit_family(queries, targets, tables, recall)

    def search(
        self,
        queries: DataFrame,
        family: HashFamily,
        scored_pairs: Accumulator | None = None,
    ) -> DataFrame:
        """Return the top matches in the buckets that each `query` probes.

        The first pass searches the cells holding a query's most likely buckets. Its score at rank
        `wanted` is a lower bound for the second pass, which keeps the number of rows to merge from
        growing with the number of cells probed.
        """
        cell_vectors, cell_probes, num_partitions = self._route(queries, family)
        score_cells = partial(_score_cells, self.dimensions, self.wanted, scored_pairs)

        def find_matches(probe_filter: Column, query_vectors: DataFrame) -> DataFrame:
            cell_queries = (
                cell_probes.filter(probe_filter)
                .join(query_vectors, "query")
                .drop("norm", "is_likeliest")
            )
            partitioned = union_by_name([cell_vectors, cell_queries]).repartition(
                num_partitions, "cell"
            )
            return partitioned.sortWithinPartitions("cell", "query").mapInArrow(
                score_cells, _MATCHES_SCHEMA
            )

        first_pass = find_matches(
            col("is_likeliest"), queries.withColumn("floor", lit(-math.inf))
        )
        first_pass = store(_top_k_per_query(first_pass, "query", self.wanted))
        if cell_probes.filter(~col("is_likeliest")).isEmpty():
            return first_pass
        min_scores = first_pass.filter(col("rank") == self.wanted).selectExpr(
            "query", "score AS floor"
        )
        second_pass = find_matches(
            ~col("is_likeliest"), queries.join(min_scores, "query", "left")
        )
        return store(
            _top_k_per_query(
                union_by_name([first_pass, second_pass]), "query", self.wanted
            )
        )

    def _route(
        self, queries: DataFrame, family: HashFamily
    ) -> tuple[DataFrame, DataFrame, int]:
        """Assign vectors and query probes to cells, and return both with the partition count."""
        rows_per_cell = COMPONENTS_PER_CELL / max(self.dimensions, _MIN_ROW_COMPONENTS)
        num_cells = math.ceil(max(self.size, 1) * family.tables / rows_per_cell)
        cell = pmod(xxhash64("bucket", "part"), lit(num_cells)).alias("cell")

        bucket_keys = _buckets(family, self.dimensions, lit(self.radius), probing=False)
        entries = store(self.rows.withColumn("bucket", bucket_keys))
        entries = entries.withColumn("bucket", explode("bucket"))
        num_parts = ceil(F.count("*") / max(rows_per_cell * BUCKET_FRACTION, 1)).alias(
            "parts"
        )
        non_empty_buckets = store(entries.groupBy("bucket").agg(num_parts))
        cell_vectors = (
            entries.join(
                broadcast_if_small(non_empty_buckets.filter(col("parts") > 1)),
                "bucket",
                "left",
            )
            .withColumn("part", zeroifnull(pmod(xxhash64("serial"), "parts")))
            .select(cell, "bucket", "vec_id", "embedding")
        )

        probe_keys = _buckets(family, self.dimensions, col("norm"), probing=True)
        num_partitions = min(
            num_cells,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        cell_probes = (
            queries.repartition(num_partitions, "query")
            .select("query", posexplode(probe_keys).alias("probe", "bucket"))
            .join(broadcast_if_small(non_empty_buckets), "bucket")
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .groupBy("query", cell)
            .agg(
                collect_list("bucket").alias("buckets"),
                bool_or(col("probe") % family.probes == 0).alias("is_likeliest"),
            )
        )
        return cell_vectors, store(cell_probes), num_partitions


def _buckets(
    family: HashFamily, dimensions: int, radius: Column, probing: bool
) -> Column:
    """Hash `embedding` to one bucket key per table, or to all its probe keys if `probing`."""

    @arrow_udf("array<bigint>")
    def compute_bucket_keys(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, radii in batches:
            for start in range(0, len(vectors), _ROWS_PER_CHUNK):
                chunk = slice(start, start + _ROWS_PER_CHUNK)
                points = _project_to_unit_sphere(
                    vectors[chunk], radii[chunk].to_numpy(), dimensions
                )
                keys = family.probe_keys(points) if probing else family.keys(points)
                sizes = np.full(len(keys), keys[0].size)
                yield arrays.list_array(keys.ravel().view(np.int64), sizes)

    return compute_bucket_keys("embedding", radius)


def _score_cells(
    dimensions: int,
    wanted: int,
    scored: Accumulator | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load each cell's vectors into memory, then score its queries one batch at a time.

    The input must be sorted by cell, with indexed vectors before queries.
    """
    loaded_cell_id = cell_index = None
    for (cell_id, is_query), group in groupby(
        _split_batches_by_cell(batches), lambda item: item[0]
    ):
        cell_batches = (batch for _, batch in group)
        if not is_query:
            loaded_cell_id, cell_index = cell_id, _CellIndex(
                pa.Table.from_batches(cell_batches), dimensions
            )
        elif cell_id == loaded_cell_id:
            yield from (
                cell_index.answer(query_batch, wanted, scored)
                for query_batch in cell_batches
            )


def _split_batches_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        is_query = np.asarray(batch["query"].is_valid())
        starts = np.flatnonzero(
            arrays.run_start_mask(cell_ids) | arrays.run_start_mask(is_query)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield (cell_ids[start], is_query[start]), batch[start:end]


class _CellIndex:
    """Task-local, in-memory index of one cell's vectors, sorted by bucket."""

    def __init__(self, cell_vectors: pa.Table, dimensions: int):
        cell_vectors = cell_vectors.sort_by("bucket")
        self._buckets = cell_vectors["bucket"].to_numpy()
        self._ids = cell_vectors["vec_id"].to_numpy()
        self._vectors = _to_matrix(cell_vectors["embedding"], dimensions)
        self._most_repeats = np.unique(self._ids, return_counts=True)[1].max()

    def answer(
        self, query_batch: pa.RecordBatch, wanted: int, scored: Accumulator | None
    ) -> pa.RecordBatch:
        """Return each query's top matches in its `buckets`, dropping scores below its `floor`."""
        buckets, counts = arrays.list_values(query_batch["buckets"])
        starts = np.searchsorted(self._buckets, buckets)
        sizes = np.searchsorted(self._buckets, buckets, "right") - starts
        queries = _to_matrix(query_batch["embedding"], self._vectors.shape[1])
        min_scores = query_batch["floor"].fill_null(-math.inf).to_numpy()
        match_ids = []
        scores = []
        for query, min_score, (low, high) in zip(
            queries, min_scores, pairwise(arrays.sizes_to_offsets(counts))
        ):
            rows = arrays.concat_ranges(starts[low:high], sizes[low:high])
            # Unlike matmul, einsum rounds identical rows the same way regardless of position.
            products = np.einsum("ij,j->i", self._vectors.take(rows, 0), query)
            rows = rows[products >= min_score]
            products = products[products >= min_score]
            top_indices = _top_k_indices(
                products, self._ids[rows], wanted * self._most_repeats
            )[:wanted]
            match_ids.append(self._ids[rows[top_indices]])
            scores.append(products[top_indices])
        if scored is not None:
            scored.add(int(sizes.sum()))
        query_ids = np.repeat(
            query_batch["query"].to_numpy(), list(map(len, match_ids))
        )
        matches = {
            "query": query_ids,
            "vec_id": np.concatenate(match_ids),
            "score": np.concatenate(scores),
        }
        return pa.record_batch(matches)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return indices of the top `count` scores plus ties, highest first and deduplicated by id."""
    threshold = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    indices = indices[np.lexsort((ids[indices], -scores[indices]))]
    return indices[np.sort(np.unique(ids[indices], return_index=True)[1])]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to `dimensions`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, sizes = arrays.list_values(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return np.ascontiguousarray(matrix[:, :dimensions])


def _project_to_unit_sphere(
    vectors: pa.Array, radius: np.ndarray | float, dimensions: int
) -> np.ndarray:
    """Scale vectors into the unit ball and append a coordinate that gives them unit norm."""
    scaled = _to_matrix(vectors, dimensions) / np.reshape(radius, (-1, 1))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
