"""Document quality scoring with a factorisation machine.

The features are hashed words, text structure statistics and hashed metadata. The model is fitted
on a bounded sample of labelled rows and can then score any table without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from changeflow.llm import arrays
from changeflow.llm.expressions import text_or_empty
from changeflow.llm.factorisation import FactorisationMachine, SparseRows

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

# Character classes whose relative frequencies are features. All other ASCII characters form one
# extra class, and non-ASCII bytes count as lowercase letters.
_CHARACTER_KINDS = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,;:'\"",
    "!?",
)
_NUM_STATISTICS = len(_CHARACTER_KINDS) + 10
_NUM_FEATURES = _NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns used to train it."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]

    def score(self) -> Column:
        """Return the probability of label 1 for each row's full `text`, treating null as empty."""
        machine = self.machine

        @arrow_udf("double")
        def predict_proba(texts: pa.Array, tags: pa.Array) -> pa.Array:
            batches = arrays.split_text_batches(
                [pa.record_batch({"text": texts, "tags": tags})]
            )
            scores = [
                machine.probabilities(_extract_features(batch)) for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]))

        return predict_proba(text_or_empty(), _hash_metadata(self.metadata))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 400,
) -> QualityModel:
    """Fit a model on at most `max_rows` labelled documents, sampled by a hash of their ids.

    `labels` has `doc_id` and `quality`. Rows with a null id or a quality other than 0 or 1 are
    ignored. Conflicting labels for an id are averaged, and training examples are deduplicated.
    `metadata` lists categorical columns or expressions of `documents`; null is its own category.
    Other columns are ignored. With no labelled documents, the model scores every row 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    inputs = documents.select(
        "doc_id", text_or_empty().alias("text"), _hash_metadata(metadata).alias("tags")
    )
    examples = inputs.join(broadcast(sampled_labels), "doc_id").select(
        "text", "tags", "label", xxhash64("doc_id", "text", "tags").alias("draw")
    )
    schema = "draw bigint, label double, features array<int>, values array<float>"
    examples = examples.mapInArrow(_build_training_batches, schema).dropDuplicates(
        ["draw"]
    )
    sample = examples.orderBy("draw").limit(max_rows).toArrow()

    features, sizes = arrays.list_values(sample["features"])
    rows = SparseRows(features, arrays.list_values(sample["values"])[0], sizes)
    machine = FactorisationMachine.fit(
        rows, sample["label"].to_numpy(), _NUM_FEATURES, rank, steps
    )
    return QualityModel(machine, metadata)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(*(pmod(value, lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


def _build_training_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        rows = _extract_features(batch)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "features": arrays.list_array(
                    rows.features.astype(np.int32), rows.sizes
                ),
                "values": arrays.list_array(rows.values.astype(np.float32), rows.sizes),
            }
        )


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse rows of text statistics, metadata and L2-normalised word features, in order."""
    num_rows = len(batch)
    word_hashes, word_counts = arrays.hash_words(batch["text"])
    flat_indices = (
        np.repeat(np.arange(num_rows) * WORD_BUCKETS, word_counts)
        + word_hashes.view(np.int64) % WORD_BUCKETS
    )
    flat_indices, bucket_counts = np.unique(flat_indices, return_counts=True)
    row_indices, buckets = np.divmod(flat_indices, WORD_BUCKETS)
    term_freqs = bucket_counts / word_counts[row_indices]

    tags = batch["tags"].flatten().to_numpy().reshape(num_rows, -1)
    statistics = _compute_text_statistics(
        batch["text"], word_hashes, word_counts, row_indices, term_freqs
    )
    num_fixed_features = _NUM_STATISTICS + tags.shape[1]
    sizes = num_fixed_features + np.bincount(row_indices, minlength=num_rows)
    is_word = arrays.concat_ranges(0, sizes) >= num_fixed_features
    features = np.empty(len(is_word), np.int64)
    values = np.empty(len(is_word))
    features[is_word], values[is_word] = (
        _NUM_STATISTICS + METADATA_BUCKETS + buckets,
        np.sqrt(term_freqs),
    )
    features[~is_word] = np.hstack(
        [np.indices(statistics.shape)[1], _NUM_STATISTICS + tags]
    ).ravel()
    values[~is_word] = np.hstack([statistics, np.ones(tags.shape)]).ravel()
    return SparseRows(features, values, sizes)


def _compute_text_statistics(
    texts: pa.Array,
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    row_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Compute text structure features, each scaled to roughly unit magnitude.

    `word_hashes` is flattened across texts, with `word_counts[i]` entries for text `i`.
    `term_freqs` holds the relative frequencies of each text's distinct words, and `row_indices`
    maps each frequency to its text.
    """
    num_rows = len(texts)
    data, offsets = arrays.text_bytes(texts)
    byte_lengths = np.diff(offsets)
    histograms = np.array(
        [np.bincount(x, minlength=256) for x in np.split(data, offsets[1:-1])]
    )
    line_hashes, line_counts = arrays.hash_fields(data, offsets, data == ord("\n"))
    line_hashes_by_text = np.split(line_hashes, np.cumsum(line_counts)[:-1])
    distinct_lines = np.array(
        [len(set(hashes.tolist())) for hashes in line_hashes_by_text]
    )
    word_to_row = np.repeat(np.arange(num_rows), word_counts)
    is_adjacent_repeat = ~(
        arrays.run_start_mask(word_hashes) | arrays.run_start_mask(word_to_row)
    )
    repeat_counts = np.bincount(word_to_row[is_adjacent_repeat], minlength=num_rows)
    statistics = {
        "constant": np.ones(num_rows),
        "characters": 2
        * np.sqrt(
            histograms @ _byte_kind_one_hot() / np.maximum(byte_lengths, 1)[:, None]
        ),
        "length": np.log1p(word_counts) / 8,
        "brevity": 1 / np.sqrt(1 + word_counts),
        "word length": np.log1p(byte_lengths / np.maximum(word_counts, 1)) / 2,
        "line length": np.log1p(word_counts / np.maximum(line_counts, 1)) / 4,
        "distinct words": np.bincount(row_indices, minlength=num_rows)
        / np.maximum(word_counts, 1),
        "word concentration": 2
        * np.sqrt(np.bincount(row_indices, term_freqs**2, num_rows)),
        "echoed words": 4 * repeat_counts / np.maximum(word_counts, 1),
        "repeated lines": 2
        * (line_counts - distinct_lines)
        / np.maximum(line_counts, 1),
    }
    return np.column_stack(list(statistics.values()))


def _byte_kind_one_hot() -> np.ndarray:
    """Return a one-hot matrix mapping each byte value to its character class."""
    class_ids = np.where(np.arange(256) < 128, len(_CHARACTER_KINDS), 0)
    for class_id, characters in enumerate(_CHARACTER_KINDS):
        class_ids[list(characters.encode())] = class_id
    return np.eye(len(_CHARACTER_KINDS) + 1, dtype=np.int64)[class_ids]
