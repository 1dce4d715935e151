"""Detect periodic runs (tandem repeats) in text, as found in looping model output and spam.

For each octave (power-of-two range) of periods, a document is split into overlapping tiles whose
size scales with the octave. Tiles are processed independently (see `run_tiles`). The resulting
fragments are shuffled by document and period, then merged into maximal runs. A text of n words
takes O(n log n) time, and words are compared by exact dictionary codes rather than hashes.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from changeflow.llm.arrays import split_text_batches
from changeflow.llm.expressions import document_key, let, text_or_empty
from changeflow.llm.run_tiles import WORD_BYTES, solve_tiles
from changeflow.llm.tables import broadcast_if_small, store

# Minimum size of a tile's core (excluding overlap), in words and in stride boundaries.
TILE_WORDS = 4_096
TILE_BOUNDARIES = 8
# Tiles of texts above this size are repartitioned across all tasks. Other tiles are not shuffled.
LONG_TEXT_BYTES = 1 << 20

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUNS_SCHEMA = "array<struct<start bigint, period bigint, length bigint>>"


def collapse_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, periodic `runs` and `collapsed` text with the repeats removed.

    Words are split on ASCII whitespace and indexed from 0. A run has a `start`, a minimal `period`
    and a `length` of at least `min_words` words and `min_repeats` periods, and cannot be extended
    in either direction. Runs may overlap or nest, and are sorted by start, then period. `collapsed`
    drops the words that fall after the first period of any run and joins the rest with spaces.

    Null text is treated as empty, and very long texts are not truncated. Duplicate rows and null
    ids get no special handling. Other columns are ignored, and empty input returns an empty result.
    """
    texts = documents.select(
        document_key().alias("doc_key"), text_or_empty().alias("text")
    )
    window = Window.partitionBy("doc_key").orderBy("cut", "end")
    prev_max_end = zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    gap = when(col("kept_from") < col("cut"), struct("kept_from", "cut"))
    edits = (
        _find_runs(texts, min_words, min_repeats)
        .withColumn("cut", col("start") + col("period"))
        .withColumn("end", col("start") + col("length"))
        .withColumn("kept_from", prev_max_end)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_list(struct("start", "period", "length"))).alias("runs"),
            sort_array(collect_list(gap)).alias("gaps"),
            F.max("end").alias("tail"),
        )
    )
    return texts.join(broadcast_if_small(store(edits)), "doc_key", "left").select(
        "doc_key.doc_id",
        coalesce("runs", array().cast(_RUNS_SCHEMA)).alias("runs"),
        let(_collapse_spaces(col("text")), _words_without_repeats).alias("collapsed"),
    )


def _find_runs(texts: DataFrame, min_words: int, min_repeats: int) -> DataFrame:
    """Return one row per periodic run for each `doc_key`."""
    if min_words < 2 or min_repeats < 2:
        raise ValueError("A run needs at least two words and two repeats.")
    is_long = octet_length("text") > LONG_TEXT_BYTES
    short_text_tiles, long_text_tiles = (
        _split_into_tiles(texts.filter(c), min_words, min_repeats)
        for c in (~is_long, is_long)
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = short_text_tiles.unionByName(
        long_text_tiles.repartition(num_partitions, "doc_key", "low", "core_start")
    )
    fragment_fields = StructType.fromDDL("period bigint, start bigint, end bigint")
    fragments = tiles.mapInArrow(
        solve_tiles, StructType([texts.schema["doc_key"], *fragment_fields])
    )
    min_length = greatest(lit(min_words), min_repeats * col("period"))
    return _merge_run_fragments(fragments).filter(col("length") >= min_length)


def _split_into_tiles(texts: DataFrame, min_words: int, min_repeats: int) -> DataFrame:
    """Split each text into tiles, with the overlap needed at their first and last boundaries."""
    num_words, min_period, stride, core_start = map(
        col, ("size", "low", "stride", "core_start")
    )
    octaves = F.filter(
        lit([2**bit for bit in range(30)]).cast("array<bigint>"),
        lambda period: num_words >= greatest(lit(min_words), min_repeats * period),
    )
    min_matches = greatest(
        min_words - (2 * min_period - 1), (min_repeats - 1) * min_period
    )
    core_size = stride * greatest(ceil(TILE_WORDS / stride), lit(TILE_BOUNDARIES))
    tile_start = greatest(core_start - stride, lit(0))
    core_end = least(core_start + core_size, num_words - min_period)
    tile_end = least(core_end + stride + 2 * min_period, num_words)
    return (
        texts.select("doc_key", _encode_words(col("text")).alias("words"))
        .withColumn("size", (octet_length("words") / WORD_BYTES).cast("bigint"))
        .withColumn("low", explode(octaves))
        .withColumn("stride", min_matches)
        .withColumn(
            "core_start",
            explode(sequence(lit(0), num_words - min_period - 1, core_size)),
        )
        .select(
            *(
                "doc_key",
                min_period,
                stride,
                core_start,
                core_end.alias("core_end"),
                tile_start.alias("first"),
            ),
            substring(
                "words",
                tile_start * WORD_BYTES + 1,
                (tile_end - tile_start) * WORD_BYTES,
            ).alias("words"),
        )
    )


def _encode_words(text: Column) -> Column:
    """Dictionary-encode words as 32-bit codes. Codes are only comparable within the same text."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], pa.binary())]
        for batch in split_text_batches([pa.record_batch({"text": texts})]):
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch["text"]))
            codes = words.flatten().dictionary_encode().indices
            offsets = pa.py_buffer(words.offsets.to_numpy() * WORD_BYTES)
            buffers = [None, offsets, codes.buffers()[1]]
            encoded_batches.append(
                pa.Array.from_buffers(pa.binary(), len(words), buffers)
            )
        return pa.concat_arrays(encoded_batches)

    return encode(text)


def _merge_run_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match intervals into runs, per document and period."""
    window = Window.partitionBy("doc_key", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("doc_key", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("length", col("end") - col("start") + col("period"))
        .select("doc_key", "start", "period", "length")
    )


def _collapse_spaces(text: Column) -> Column:
    for character in _WHITE_SPACE[1:]:
        text = replace(text, lit(character), lit(" "))
    return trim(regexp_replace(text, "  +", " "))


def _words_without_repeats(text: Column) -> Column:
    """Remove repeats by keeping only the words in the `gaps` between them and from `tail` on."""

    def join_retained_words(words: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return F.slice(words, gap["kept_from"] + 1, gap["cut"] - gap["kept_from"])

        tail = F.slice(words, col("tail") + 1, size(words))
        return concat_ws(" ", flatten(transform("gaps", slice_gap)), tail)

    return when(isnull("gaps"), text).otherwise(
        let(split(text, " "), join_retained_words)
    )
