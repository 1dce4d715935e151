"""A naive Bayes classifier for short texts that scales to any number of terms and labels.

The model has a weight for each observed term-label pair. Weights are integers, so their sums are
order-independent and identical texts always get identical predictions.

A frequent term has a weight for nearly every label, so joining it to the texts would fan out to
texts times labels. Frequent terms' weights are broadcast instead, and only rare terms are joined.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    lit,
    log,
    size,
    struct,
)

from changeflow.operators.joins import join_null_safe, union_by_name
from changeflow.sources.scratch import materialize

# Smoothing: pseudo-examples added to every term, following the overall label distribution.
PRIOR_EXAMPLES = 8
# Subtracted from every count, since a single term-label co-occurrence is usually noise.
DISCOUNT = 0.9
# Maximum number of weights to broadcast. Does not affect predictions.
MAX_BROADCAST_WEIGHTS = 500_000
# Approximate number of weights that a task aggregates at a time.
WEIGHTS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: rows of `term`, `frequency` and `votes`, plus the most frequent label.

    A vote holds a `label`, that label's `prior` and the term's `weight` for it.
    """

    weights: DataFrame
    commonest: str | None
    commonest_size: int

    @classmethod
    def fit(cls, examples: DataFrame, label: str) -> "TextClassifier":
        """Train on rows that have a non-null label and a list of `terms`."""
        examples = examples.select(col(label).alias("label"), "terms")
        label_counts = materialize(
            examples.groupBy("label").agg(count("*").alias("size"))
        )
        total, majority_class = label_counts.agg(
            F.sum("size"), F.max(struct("size", "label"))
        ).first()

        counts = (
            examples.select("label", _explode_distinct_terms())
            .groupBy("term", "label")
            .count()
        )
        pseudo_count = PRIOR_EXAMPLES * col("size") / lit(total or 1)
        weight = _fixed_point_log(1 + (col("count") - DISCOUNT) / pseudo_count).alias(
            "weight"
        )
        weights = join_null_safe(
            counts.filter(isnotnull("term")), label_counts, ["label"]
        )
        vote = struct("label", _fixed_point_log(col("size")).alias("prior"), weight)
        weights = weights.groupBy("term").agg(
            F.sum("count").alias("frequency"), collect_list(vote).alias("votes")
        )
        majority_count, majority_label = majority_class or (1, None)
        return cls(materialize(weights), majority_label, majority_count)

    def predict(self, documents: DataFrame, name: str) -> DataFrame:
        """Replace `terms` with the most likely label. Rows must be unique on the other columns.

        Weights are positive, so a label with no votes can win only if it is the most frequent one.
        Ties go to the label that sorts last.
        """
        key_columns = [column for column in documents.columns if column != "terms"]
        is_rare = col("frequency") <= self._highest_rare_frequency()
        frequent = self.weights.filter(~is_rare)
        rare = self.weights.filter(is_rare)
        sc = documents.sparkSession.sparkContext
        broadcast_weights = sc.broadcast(
            frequent.select("term", "votes").toArrow().combine_chunks()
        )

        @arrow_udf("struct<score bigint, label string>")
        def predict_batch(terms: pa.Array, rare_votes: pa.Array) -> pa.Array:
            return _predict_labels(terms, rare_votes, broadcast_weights.value)

        rows = documents.select(struct(*key_columns).alias("row"), "terms")
        row_terms = rows.select("row", _explode_distinct_terms())
        row_terms = row_terms.join(
            broadcast(frequent.select("term")), "term", "left_anti"
        )
        row_votes = row_terms.join(rare.hint("merge"), "term").select("row", "votes")
        features = union_by_name(
            [rows.withColumn("terms", array_distinct("terms")), row_votes]
        )
        aggregations = (
            flatten(collect_list(column)).alias(column) for column in ("terms", "votes")
        )
        default_prediction = struct(
            _fixed_point_log(lit(self.commonest_size)).alias("score"),
            lit(self.commonest).cast("string").alias("label"),
        )
        prediction = greatest(predict_batch("terms", "votes"), default_prediction)[
            "label"
        ]
        return (
            features.groupBy("row")
            .agg(*aggregations)
            .select("row.*", prediction.alias(name))
        )

    def _highest_rare_frequency(self) -> int:
        """Return the frequency above which all terms' weights fit in `MAX_BROADCAST_WEIGHTS`."""
        weight_counts = self.weights.groupBy("frequency").agg(F.sum(size("votes")))
        budget = MAX_BROADCAST_WEIGHTS
        for frequency, num_weights in weight_counts.orderBy(desc("frequency")).take(
            budget + 1
        ):
            budget -= num_weights
            if budget < 0:
                return frequency
        return 0


def _predict_labels(
    terms: pa.ListArray, rare_votes: pa.ListArray, frequent: pa.Table
) -> pa.Array:
    """Return each text's highest `score` and its `label`, or null if its terms have no votes."""
    term_indices = pc.index_in(terms.flatten(), frequent["term"])
    text_indices = _list_parent_indices(terms)[
        term_indices.is_valid().to_numpy(zero_copy_only=False)
    ]
    term_indices = term_indices.drop_null().to_numpy()
    vote_counts = pc.list_value_length(frequent["votes"]).to_numpy()[term_indices]
    chunk_ids = (
        np.bincount(text_indices, vote_counts, len(terms)).cumsum() // WEIGHTS_PER_CHUNK
    )
    chunk_results = []
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(terms)]
    ):
        chunk = slice(*np.searchsorted(text_indices, [start, end]))
        broadcast_votes = _flatten_votes(
            frequent["votes"].take(term_indices[chunk]).combine_chunks(),
            text_indices[chunk],
        )
        joined_votes = _flatten_votes(rare_votes[start:end], np.arange(start, end))
        chunk_results.append(
            _top_label_per_text(
                pa.concat_tables([broadcast_votes, joined_votes]), len(terms)
            )
        )
    predictions = pa.concat_tables(chunk_results)
    order = pc.index_in(np.arange(len(terms)), predictions["text"])
    fields = [
        predictions[name].take(order).combine_chunks()
        for name in ("score_max", "label_max")
    ]
    return pa.StructArray.from_arrays(fields, ["score", "label"], mask=order.is_null())


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _flatten_votes(votes: pa.ListArray, text_indices: np.ndarray) -> pa.Table:
    """Return one row per vote, with the index of the `text` it belongs to."""
    label, prior, weight = votes.flatten().flatten()
    columns = [
        text_indices[_list_parent_indices(votes)],
        label.cast(pa.string()),
        prior,
        weight,
    ]
    return pa.table(columns, ["text", "label", "prior", "weight"])


def _top_label_per_text(votes: pa.Table, text_count: int) -> pa.Table:
    """Return the top score and label for each `text`. Ties go to the label that sorts last."""
    groups = votes.group_by(["text", "label", "prior"], use_threads=False)
    sums = groups.aggregate([("weight", "sum")])
    text_indices = sums["text"].to_numpy()
    scores = pc.add(sums["prior"], sums["weight_sum"]).to_numpy()
    max_scores = np.zeros(text_count, np.int64)
    np.maximum.at(max_scores, text_indices, scores)
    tied = sums.append_column("score", pa.array(scores)).filter(
        pa.array(scores == max_scores[text_indices])
    )
    return tied.group_by("text", use_threads=False).aggregate(
        [("score", "max"), ("label", "max")]
    )


def _explode_distinct_terms() -> Column:
    return explode_outer(array_distinct("terms")).alias("term")


def _fixed_point_log(value: Column) -> Column:
    """Return the natural logarithm, scaled by one million and rounded to an integer."""
    return F.round(log(value) * 1_000_000).cast("bigint")
