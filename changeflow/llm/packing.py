"""Pack documents into training sequences that each follow a target mixture of sources.

Scheduling uses deficit round-robin (Shreedhar and Varghese, 1996), with one token queue per source.
In each cycle a queue is credited its quantum (its share of a sequence), emits that many whole
tokens and carries the remainder over as its deficit. The number of tokens emitted after any cycle
has a closed form, so tasks can compute all deficits without depending on earlier partitions.
Initial deficits are spread evenly between 0 and 1, so that small queues do not all emit in the
same cycle.

Token ids are never shuffled. The task that tokenizes them writes them to a bucketed table. Split
points are computed from document lengths, and only that metadata is shuffled to the buckets.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from changeflow.llm.expressions import text_or_empty
from changeflow.llm.tables import broadcast_if_small, store, store_in_buckets
from changeflow.llm.tokens import ID_BYTES, make_tokenizer_udf
from changeflow.operators.joins import join_null_safe
from changeflow.operators.ordering import number_rows, running_totals

# Fractional part of the golden ratio. Its consecutive multiples are evenly distributed modulo 1.
DEFICIT_STEP = (5**0.5 - 1) / 2
# A block is 2**10 consecutive documents. Smaller blocks add files; larger blocks slow the join.
BLOCK_BITS = 10


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences without padding.

    Returns one row per document segment, with `doc_id`, `source`, `doc_tokens`, `start` within the
    document, `length`, `sequence_id`, `offset` within the sequence and `ids` (little-endian 32-bit
    integers). Every token belongs to exactly one segment, and only the last sequence can be short.

    `weights` sets the target proportions and must include every source. When a queue is exhausted,
    its share is redistributed to the others. By default, sources are weighted by token count, so
    they all finish together. Every queue is scheduled in every cycle, so each cycle is within one
    token of every target. Sequence boundaries differ from cycle boundaries by the net change in all
    deficits: at most one token per source, and typically sqrt(number of sources) / 3 in total.

    Within a queue, documents are ordered by a hash of their id and tokens, with ties broken by
    input order. Null text is treated as empty, very long documents span multiple sequences, and a
    null source gets its own queue. Rows with duplicate or null ids are all packed. Other columns
    are ignored, and empty input returns an empty result.
    """
    if sequence_length < 1 or any(weight <= 0 for weight in (weights or {}).values()):
        raise ValueError("The sequence length and all weights must be positive.")
    tokenize = make_tokenizer_udf(documents.sparkSession, tokenizer_file, end_id)
    tokenized = documents.select(
        "doc_id", "source", tokenize(text_or_empty()).alias("ids")
    )
    tokenized = tokenized.withColumns(
        {
            "doc_tokens": (octet_length("ids") / ID_BYTES).cast("bigint"),
            "draw": xxhash64("doc_id", "ids"),
            "row": monotonically_increasing_id(),
        }
    )
    num_buckets = _bucket_count(documents.sparkSession)
    tokenized = store_in_buckets(_with_block_id(tokenized), "block", num_buckets)

    doc_lengths = tokenized.select("source", "draw", "row", "doc_tokens")
    queued_docs = running_totals(
        doc_lengths, ["source", "draw", "row"], {"queue_end": "doc_tokens"}
    )
    quanta = broadcast_if_small(
        _compute_queue_quanta(queued_docs, weights, sequence_length)
    )
    cycle_segments = _split_by_cycle(join_null_safe(queued_docs, quanta, ["source"]))
    schedule = running_totals(
        cycle_segments, ["cycle", "source", "queue_end"], {"stream_end": "length"}
    )
    splits = _split_into_sequences(schedule, sequence_length, num_buckets)

    # Spark only uses the bucketing if `block` is the sole equi-join key, so match `row` by range.
    split_row_id = col("cut_row")
    join_condition = (col("block") == col("cut_block")) & col("row").between(
        split_row_id, split_row_id
    )
    token_ids = substring("ids", col("start") * ID_BYTES + 1, col("length") * ID_BYTES)
    segments = tokenized.join(splits.hint("shuffle_hash"), join_condition).select(
        "*", inline("cuts")
    )
    position_columns = "start", "length", "sequence_id", "offset"
    return segments.select(
        "doc_id", "source", "doc_tokens", *position_columns, token_ids.alias("ids")
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its segments' start `offsets`."""
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    grouped = segments.groupBy("sequence_id").agg(sorted_segments.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _bucket_count(spark: SparkSession) -> int:
    """Use one bucket per shuffle partition, so join tasks are sized as in a shuffle join."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


def _with_block_id(df: DataFrame) -> DataFrame:
    return df.withColumn("block", shiftright("row", BLOCK_BITS))


def _compute_queue_quanta(
    queued_docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    sequence_length: int,
) -> DataFrame:
    """Compute each queue's global offset (`head`), per-cycle `quantum` and initial `deficit`."""
    weight = F.sum("doc_tokens") if weights is None else _lookup_source_weight(weights)
    queue_start = F.min(col("queue_end") - col("doc_tokens"))
    sources = queued_docs.groupBy("source").agg(
        weight.alias("weight"), queue_start.alias("head")
    )
    sources = number_rows(sources, ["weight", "source"])
    total_weight = (
        sources.agg(F.sum(col("weight").cast("decimal(38,18)"))).first()[0] or 1
    )
    quantum = col("weight") * float(sequence_length) / float(total_weight)
    deficit = col("position") * DEFICIT_STEP % 1
    return store(sources.withColumns({"quantum": quantum, "deficit": deficit}))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(
        raise_error(format_string("Source %s has no weight.", "source"))
    )


def _split_by_cycle(queued_docs: DataFrame) -> DataFrame:
    """Split each document into the segments that its queue emits in each `cycle`.

    After `k` cycles a queue has emitted `floor(deficit + k * quantum)` tokens. If the quantum is
    less than one token, `turn` counts only the cycles that emit a token.
    """
    quantum = col("quantum")
    deficit = col("deficit")
    turn = col("turn")
    doc_end = col("queue_end") - col("head")
    step = greatest(quantum, lit(1.0))
    doc_start = doc_end - col("doc_tokens")
    turns = sequence(floor(doc_start / step) - 1, ceil(doc_end / step))
    segment_start = greatest(doc_start, floor(turn * step + deficit))
    segment_end = least(doc_end, floor((turn + 1) * step + deficit))
    cycle = when(quantum >= 1, turn + 1).otherwise(ceil((turn + 1 - deficit) / quantum))
    return (
        queued_docs.withColumn("turn", explode(turns))
        .filter(segment_end > segment_start)
        .select(
            "row",
            "source",
            "queue_end",
            cycle.alias("cycle"),
            (segment_start - doc_start).alias("start"),
            (segment_end - segment_start).alias("length"),
        )
    )


def _split_into_sequences(
    schedule: DataFrame, sequence_length: int, buckets: int
) -> DataFrame:
    """Split scheduled segments at sequence boundaries and collect them as `cuts` per `cut_row`.

    The result is partitioned by `cut_block` to match the bucketed table, so the join needs no
    further shuffle.
    """
    end = col("stream_end")
    sequence_id = col("sequence_id")
    start = end - col("length")
    sequence_ids = sequence(
        floor(start / sequence_length), floor((end - 1) / sequence_length)
    )
    low = greatest(start, sequence_id * sequence_length)
    high = least(end, (sequence_id + 1) * sequence_length)
    segment_columns = {
        "start": col("start") + low - start,
        "length": high - low,
        "sequence_id": sequence_id,
        "offset": low - sequence_id * sequence_length,
    }
    segments = (
        _with_block_id(schedule)
        .withColumn("sequence_id", explode(sequence_ids))
        .withColumns(segment_columns)
    )
    grouped = segments.repartition(buckets, "block").groupBy("block", "row")
    return grouped.agg(collect_list(struct(*segment_columns))).toDF(
        "cut_block", "cut_row", "cuts"
    )
