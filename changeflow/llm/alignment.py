"""Aligning the tokens of two tokenizers, as distilling one model into another needs.

Two tokens are *linked* if their bytes overlap, and linked tokens form a *group*: the shortest
stretch of text at whose ends both tokenizers cut. Every token points to the last token of the other
side that it overlaps. Doubling these pointers takes all tokens of a group to its last one, in a
number of array operations that is logarithmic in the longest group of a batch.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
    when,
)

from changeflow.llm import arrays
from changeflow.llm.expressions import text_or_empty
from changeflow.llm.tables import store, unique_column_name
from changeflow.llm.token_pairs import TokenizerPair, TokenBatch

# A broadcast pair takes about 50 bytes. More pairs than this are joined by a shuffle.
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """
    n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    links array<struct<a_id int, b_id int, count int>>
"""
_PAIR_KEY = ["a_id", "b_id"]
# What follows an id: within a side, after a group's A side, after a group, and after a text.
_DELIMITERS = [",", "|", ";", ""]


def align_tokens(
    documents: DataFrame, byte_level_file: str, piece_file: str
) -> DataFrame:
    """Align each text's tokens under a byte-level BPE (A) and a SentencePiece model (B).

    Returns for each row `doc_id`, the numbers `n_a`, `n_b`, `n_groups` and `n_links`, the `groups`
    as text like `a1,a2|b1;a3|b2,b3`, and in `links` the `count` of each linked `a_id` and `b_id`.

    Both sides spell a blank and the text, and the names of special tokens are plain text. A text
    that is null, empty or altered by either tokenizer has no tokens. Very long texts are aligned
    whole. Repeated rows and null ids are treated like any others. Other columns are ignored, and an
    empty table gives an empty result.
    """
    files = Path(byte_level_file).read_text("utf-8"), Path(piece_file).read_bytes()
    shared = documents.sparkSession.sparkContext.broadcast({"files": files})

    @arrow_udf(_ALIGNMENT_SCHEMA)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A worker keeps a broadcast's value between tasks, and with it the words it has seen.
        state = shared.value
        if "aligner" not in state:
            state["aligner"] = Aligner(TokenizerPair(*state["files"]))
        for part in arrays.split_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield state["aligner"].align(part["text"])

    aligned = documents.select("doc_id", align(text_or_empty()).alias("alignment"))
    return aligned.select("doc_id", "alignment.*")


def count_links(aligned: DataFrame) -> DataFrame:
    """Each id pair's `count` of links in the corpus, and whether it `is_best` for its B id.

    Pairs that tie for a B id's highest count are all best. They map one vocabulary to the other.
    """
    pairs = (
        aligned.select(inline("links"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("count"))
    )
    highest = F.max("count").over(Window.partitionBy("b_id"))
    return pairs.withColumn("is_best", col("count") == highest)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's `links` by how usual they are in the whole of `aligned`.

    `n_best` counts the links whose pair is best, and `count_sum` adds up the pair counts of all.
    """
    row = unique_column_name(aligned, "row")
    aligned = store(aligned.withColumn(row, monotonically_increasing_id()))
    pairs = store(count_links(aligned)).withColumnRenamed("count", "total")
    pairs = broadcast(pairs) if pairs.count() <= MAX_BROADCAST_PAIRS else pairs
    scores = (
        aligned.select(row, inline("links"))
        .join(pairs, _PAIR_KEY)
        .groupBy(row)
        .agg(
            F.sum(when(col("is_best"), col("count"))).alias("n_best"),
            F.sum(col("count") * col("total")).alias("count_sum"),
        )
    )
    added = ["n_best", "count_sum"]
    return (
        aligned.drop("links", *added)
        .join(scores, row, "left")
        .drop(row)
        .fillna(0, added)
    )


def find_chain_ends(successors: np.ndarray) -> np.ndarray:
    """Where each chain of pointers ends. An end points to itself."""
    while not np.array_equal(doubled := successors[successors], successors):
        successors = doubled
    return successors


def _byte_to_token_index(tokens: TokenBatch) -> np.ndarray:
    """For each byte, the number of the token that holds it."""
    opens = np.zeros(tokens.ends.max(initial=0), np.int32)
    opens[tokens.ends[:-1]] = 1
    return opens.cumsum(out=opens)


class Aligner:
    """Aligns batches of texts inside a task."""

    def __init__(self, tokenizers: TokenizerPair):
        self._tokenizers = tokenizers
        numerals = [
            f"{n}{mark}" for n in range(max(tokenizers.sizes)) for mark in _DELIMITERS
        ]
        self._numerals = pa.array(numerals, pa.large_binary())

    def align(self, texts: pa.Array) -> pa.StructArray:
        a, b = self._tokenizers.encode(texts)
        last_b = _byte_to_token_index(b)[a.ends - 1]
        last_a = _byte_to_token_index(a)[b.ends - 1]
        # A group's two last tokens point at each other; that of A is made the end of all chains.
        is_end = b.ends[last_b] == a.ends
        onward = np.where(is_end, np.arange(len(last_b)), len(last_b) + last_b)
        a_labels, b_labels = np.split(
            find_chain_ends(np.concatenate([onward, last_a])), [len(onward)]
        )

        b_closes = np.roll(arrays.run_start_mask(b_labels), -1)
        n_a, n_b = np.diff(a.offsets), np.diff(b.offsets)
        n_groups = np.diff(np.searchsorted(b_labels[b_closes], a.offsets))
        columns = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
            "groups": self._spell_groups(a, b, a_labels, b_labels),
            "links": self._tally_links(a, b, last_b, last_a, b_closes),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _spell_groups(
        self, a: TokenBatch, b: TokenBatch, a_labels: np.ndarray, b_labels: np.ndarray
    ) -> pa.Array:
        """A token's label is the number of its group's last A token."""
        a_marks = a_labels == np.arange(len(a_labels))
        b_marks = 2 * np.roll(arrays.run_start_mask(b_labels), -1)
        b_marks[b.offsets[1:][np.diff(b.offsets) > 0] - 1] = 3
        entries = np.full(len(a.ids) + len(b.ids), -1, np.int32)
        entries[np.arange(len(b.ids)) + b_labels + 1] = (
            len(_DELIMITERS) * b.ids + b_marks
        )
        entries[entries < 0] = len(_DELIMITERS) * a.ids + a_marks
        data, ends = arrays.text_bytes(self._numerals.take(entries))
        offsets = pa.array(ends[a.offsets + b.offsets], pa.int32()).buffers()[1]
        return pa.StringArray.from_buffers(
            len(a.offsets) - 1, offsets, pa.py_buffer(data)
        )

    def _tally_links(
        self,
        a: TokenBatch,
        b: TokenBatch,
        last_b: np.ndarray,
        last_a: np.ndarray,
        b_closes: np.ndarray,
    ) -> pa.Array:
        """An overlap ends where one of its tokens does, so the links are the pointers."""
        (a_size, b_size), texts = self._tokenizers.sizes, len(a.offsets) - 1
        a_keys = (
            np.repeat(np.arange(texts) * a_size, np.diff(a.offsets)) + a.ids
        ) * b_size
        inner = np.flatnonzero(~b_closes)
        keys = np.concatenate(
            [a_keys + b.ids[last_b], a_keys[last_a[inner]] + b.ids[inner]]
        )
        keys, counts = np.unique(keys, return_counts=True)
        rows, *pair = np.unravel_index(keys, (texts, a_size, b_size))
        fields = [values.astype(np.int32) for values in (*pair, counts)]
        links = pa.StructArray.from_arrays(fields, [*_PAIR_KEY, "count"])
        return arrays.list_array(links, np.bincount(rows, minlength=texts))
