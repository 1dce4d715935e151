"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Shingle sets are deduplicated, then grouped into neighbourhoods of sets connected by rare shingles.
No matching pair spans two neighbourhoods. Each neighbourhood is self-joined in one task using a
count-vector R-tree. A neighbourhood too large for one task is first joined within partitions. Its
sets are then regrouped by rare shingle and joined again wherever clusters could still merge.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.arrays import list_values
from changeflow.llm.count_tree import merge_similar, meets_jaccard_threshold
from changeflow.llm.shingle_sets import build_shingle_sets
from changeflow.llm.tables import store
from changeflow.operators.components import connected_components
from changeflow.operators.joins import join_null_safe

# Target partition size in shingles, including a fixed overhead for each set.
PART_WEIGHT = 1_000_000
_SET_WEIGHT = 250
# If the unmatched sets (those outside the hub's cluster) need more partitions than this, they are
# hashed into buckets, with this many buckets per partition.
_SMALL_PARTITION_COUNT = 8

TileJoinFn = Callable[[DataFrame], DataFrame]


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    groups: int = 64,
) -> DataFrame:
    """Match documents with Jaccard similarity >= `threshold` and return the connected components.

    Returns one row per input row with `doc_id`, `doc_key`, `n_shingles`, `component_id` (the
    smallest id in the cluster) and `is_first`, which flags exactly one row with that id per cluster.
    `groups` is the dimension of the count vectors and only affects performance.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle, and null or blank text never matches. Duplicate rows match like any other
    copies, and null ids sort last. Other columns are ignored, and empty input produces empty
    output. Long texts are not truncated.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    shingled_df = build_shingle_sets(documents, shingle_words, threshold_ratio)
    shingled_df = store(shingled_df.withColumn("row", monotonically_increasing_id()))

    doc_id = col("doc_key.doc_id")
    has_digest = col("digest").isNotNull()
    sort_key = struct(doc_id.isNull().alias("is_last"), "doc_key", "row")
    distinct_df = store(
        shingled_df.filter(has_digest)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.min(sort_key).alias("first"))
    )
    sets_df = (
        shingled_df.withColumnRenamed("row", "node")
        .filter(has_digest)
        .join(distinct_df, "node", "left_semi")
    )
    clusters_df = _cluster_sets(sets_df, threshold_ratio, groups)

    labelled_df = distinct_df.join(clusters_df, "node", "left")
    labelled_df = labelled_df.withColumn("label", coalesce("label", "node"))
    representatives_df = labelled_df.groupBy("label").agg(F.min("first").alias("first"))
    digest_lookup_df = join_null_safe(
        labelled_df.select("digest", "label"), representatives_df, ["label"]
    )
    clustered_df = join_null_safe(
        shingled_df.filter(has_digest), digest_lookup_df, ["digest"]
    )
    blank_df = shingled_df.filter(~has_digest).withColumn("first", sort_key)
    return clustered_df.unionByName(blank_df, allowMissingColumns=True).select(
        doc_id,
        "doc_key",
        col("size").alias("n_shingles"),
        col("first.doc_key.doc_id").alias("component_id"),
        (col("first.row") == col("row")).alias("is_first"),
    )


def _cluster_sets(sets_df: DataFrame, threshold: Fraction, groups: int) -> DataFrame:
    """Return the cluster `label` of each `node`. Omitted nodes use their own id as the label."""

    def join_tiles(tiles_df: DataFrame) -> DataFrame:
        tile_keys = "neighbourhood", "part", "other_part"
        grouped = tiles_df.select(
            *tile_keys, "node", "label", "size", "shared", "is_probe"
        ).groupBy(*tile_keys)
        return grouped.applyInArrow(
            lambda tile: _join_tile(tile, threshold, groups),
            "node bigint, label bigint",
        )

    postings_df = sets_df.select("node", explode("prefix").alias("key"))
    members = store(_build_neighbourhoods(sets_df, postings_df, threshold))
    single_partition_df = members.filter(col("parts") == 1)
    multi_partition_df = members.filter(col("parts") > 1)
    clusters_df = join_tiles(_build_partition_tiles(single_partition_df))
    if not multi_partition_df.isEmpty():
        clusters_df = clusters_df.unionByName(
            _cluster_across_partitions(multi_partition_df, postings_df, join_tiles)
        )
    return store(clusters_df)


def _build_neighbourhoods(
    sets_df: DataFrame, postings_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate sets with their `neighbourhood`, its `hub` and its partition count (`parts`)."""
    min_nodes_df = postings_df.groupBy("key").agg(F.min("node").alias("head"))
    components_df = connected_components(
        join_null_safe(postings_df, min_nodes_df, ["key"]), "node", "head"
    )
    components_df = components_df.withColumnRenamed("component", "neighbourhood")
    members = sets_df.select("node", "size", "shared", "commonness").join(
        components_df, "node"
    )
    stats_df = members.groupBy("neighbourhood").agg(
        _required_partition_count().alias("parts"),
        F.min("size").alias("min_size"),
        F.max(struct(size("shared") / col("size"), "commonness", "node"))["node"].alias(
            "hub"
        ),
    )
    max_overlap = size("shared").cast("bigint")
    is_candidate = meets_jaccard_threshold(
        max_overlap, col("size") + col("min_size"), threshold
    )
    return join_null_safe(members, stats_df, ["neighbourhood"]).filter(is_candidate)


def _build_partition_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per partition, replicating the hub (the set most likely to match) to each."""
    is_hub = col("node") == col("hub")
    partition_ids = when(is_hub, _index_range("parts")).otherwise(
        array(_hash_partition_id("parts"))
    )
    return members.withColumn("part", explode(partition_ids)).withColumns(
        {"other_part": col("part"), "label": col("node"), "is_probe": lit(True)}
    )


def _cluster_across_partitions(
    members: DataFrame, postings_df: DataFrame, join_tiles: TileJoinFn
) -> DataFrame:
    """Join within partitions, then across partitions only for sets outside the hub's cluster."""
    edges_df = store(join_tiles(_build_partition_tiles(members)))
    initial_clusters_df = connected_components(edges_df, "node", "label").toDF(
        "node", "label"
    )
    labelled_df = members.select("neighbourhood", "hub", "node", "size").join(
        initial_clusters_df, "node", "left"
    )
    labelled_df = store(
        join_null_safe(
            labelled_df, initial_clusters_df.toDF("hub", "hub_label"), ["hub"]
        )
        .withColumn("label", coalesce("label", "node"))
        .withColumn("is_stray", col("label") != coalesce("hub_label", "hub"))
    )
    if labelled_df.filter("is_stray").isEmpty():
        return initial_clusters_df
    tiles_df = _between_parts(store(_split_neighbourhoods(labelled_df, postings_df)))
    edges_df = edges_df.unionByName(
        join_tiles(tiles_df.join(members.select("node", "shared"), "node"))
    )
    return connected_components(edges_df, "node", "label").toDF("node", "label")


def _split_neighbourhoods(labelled_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Split neighbourhoods into overlapping buckets that co-locate unmatched sets with all candidates.

    A set is unmatched (`is_stray`) if it is outside the hub's cluster. All sets sharing a prefix
    shingle go to the bucket of the smallest unmatched node among them, and shingles with no
    unmatched set are dropped. A large, sparsely connected neighbourhood therefore needs only a few
    copies of each set, regardless of its partition count.
    """
    num_partitions = _required_partition_count()
    num_buckets = (
        when(
            num_partitions > _SMALL_PARTITION_COUNT,
            num_partitions * _SMALL_PARTITION_COUNT,
        )
        .otherwise(1)
        .alias("cells")
    )
    bucket_counts_df = (
        labelled_df.filter("is_stray").groupBy("neighbourhood").agg(num_buckets)
    )
    labelled_postings_df = postings_df.join(labelled_df, "node")
    min_nodes_df = (
        labelled_postings_df.filter("is_stray")
        .groupBy("neighbourhood", "key")
        .agg(F.min("node").alias("node"))
    )
    bucket_id = xxhash64("neighbourhood", _hash_partition_id("cells"))
    key_buckets_df = join_null_safe(
        min_nodes_df, bucket_counts_df, ["neighbourhood"]
    ).select("key", bucket_id.alias("cell"))
    return (
        join_null_safe(labelled_postings_df, key_buckets_df, ["key"], "inner")
        .select(col("cell").alias("neighbourhood"), "node", "label", "size", "is_stray")
        .distinct()
    )


def _between_parts(members: DataFrame) -> DataFrame:
    """Build the tiles for the cross-partition join.

    Partitions of unmatched sets are numbered first. Each is paired with itself and every later
    partition, and acts as the probe side.
    """
    is_unmatched = col("is_stray")
    partition_counts_df = members.groupBy("neighbourhood").agg(
        _required_partition_count(is_unmatched).alias("stray_parts"),
        _required_partition_count(~is_unmatched).alias("core_parts"),
    )
    core_partition_id = col("stray_parts") + _hash_partition_id("core_parts")
    assigned_df = join_null_safe(
        members, partition_counts_df, ["neighbourhood"]
    ).withColumns(
        {
            "own": when(is_unmatched, _hash_partition_id("stray_parts")).otherwise(
                core_partition_id
            ),
            "partners": col("stray_parts")
            + when(is_unmatched, col("core_parts")).otherwise(0),
        }
    )
    return assigned_df.withColumn(
        "partner", explode(_index_range("partners"))
    ).withColumns(
        {
            "part": least("own", "partner"),
            "other_part": greatest("own", "partner"),
            "is_probe": col("own") <= col("partner"),
        }
    )


def _required_partition_count(condition: Column | None = None) -> Column:
    weight = col("size") + _SET_WEIGHT
    total_weight = F.sum(
        weight if condition is None else when(condition, weight).otherwise(0)
    )
    return ceil(total_weight / PART_WEIGHT)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_partitions_col))


def _index_range(end: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(end) - 1)


def _join_tile(tile: pa.Table, threshold: Fraction, groups: int) -> pa.Table:
    """Run the similarity join on one tile and return the relabelled nodes with their new labels."""
    old_labels = tile["label"].to_numpy()
    is_probe = np.asarray(tile["is_probe"])
    shingles, counts = list_values(tile["shared"])
    sizes = tile["size"].to_numpy()
    new_labels = merge_similar(
        shingles, counts, sizes, old_labels, is_probe, threshold, groups
    )
    return pa.table({"node": tile["node"], "label": new_labels}).filter(
        new_labels != old_labels
    )
