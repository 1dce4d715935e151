"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the
last preserve their input columns, regardless of name. Null texts are treated as empty, long texts
are not truncated, all other columns are nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, length, size, struct, when

from changeflow.llm.decontamination import find_windows
from changeflow.llm.expressions import document_key
from changeflow.llm.jaccard_join import cluster_similar_documents
from changeflow.llm.pii import find_personal_data, redact
from changeflow.llm.queries import MIN_QUALITY, pack_for_training, build_quality_score
from changeflow.llm.tables import (
    broadcast_if_small,
    read_table,
    prefilter_by_hash,
    store,
    unique_column_name,
)
from changeflow.sources.scratch import ScratchTable, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on `labels`.

    Identical texts get the same prediction. If no document is labeled, all are kept.
    """
    return docs.filter(
        build_quality_score(docs, read_table(spark, sf_dir, "labels")) >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, and null ids sort last. Texts without words are all kept.
    """
    key_col = unique_column_name(docs, "key")
    dedup_col = unique_column_name(docs, "copy")
    duplicate_keys_table = ScratchTable(spark)
    with scratch_scope(spark):
        clusters = cluster_similar_documents(docs, shingle_words=5, threshold=0.8)
        key_stats = clusters.groupBy(col("doc_key").alias(key_col)).agg(
            bool_or("is_first").alias("stays"), count("*").alias("rows")
        )
        duplicate_keys = duplicate_keys_table.append(
            key_stats.filter(~col("stays") | (col("rows") > 1))
        )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys.select(key_col)),
            document_key() == col(key_col),
            how,
        )

    unique_docs = join_docs(duplicate_keys, "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if retained_keys.isEmpty():
        return unique_docs
    # Rows with the same id and text share a key, so deduplicate them to one row per key.
    duplicate_docs = join_docs(retained_keys, "left_semi").withColumn(
        dedup_col, struct("*").cast("string")
    )
    row_number = F.row_number().over(
        Window.partitionBy(document_key()).orderBy(dedup_col)
    )
    return unique_docs.union(
        duplicate_docs.withColumn(dedup_col, row_number)
        .filter(col(dedup_col) == 1)
        .drop(dedup_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a `benchmark` item.

    Shorter items must match in full. Rows that share an id are each checked on their own text.
    """
    key_col = unique_column_name(docs, "key")
    matches = find_windows(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    contaminated_keys = store(matches.select(col("doc_key").alias(key_col)).distinct())
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key() == col(key_col),
        "left_anti",
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and update `n_chars` for redacted rows.

    All rows are kept, including duplicates, and null texts remain null. Texts without PII bypass
    the join, so they need not be shuffled regardless of how many matches there are.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    pii_spans = find_personal_data(docs).spans.filter(size("spans") > 0)
    pii_spans = store(
        pii_spans.select("doc_key", "spans").distinct().toDF(key_col, spans_col)
    )
    n_chars = when(col(spans_col).isNull(), col("n_chars")).otherwise(length("text"))
    prefilter_args = document_key()["text_hash"], pii_spans.select(
        col(key_col)["text_hash"]
    )
    redacted = (
        prefilter_by_hash(docs, *prefilter_args)
        .join(broadcast_if_small(pii_spans), document_key() == col(key_col), "left")
        .withColumn("text", redact(col("text"), col(spans_col)))
        .withColumn("n_chars", n_chars)
        .drop(key_col, spans_col)
    )
    return prefilter_by_hash(docs, *prefilter_args, how="left_anti").union(redacted)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed. An empty text yields only the end-of-text token, and rows with a null
    source are packed as one group.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    stage_output = ScratchTable(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = stage_output.replace(stage(spark, docs, sf_dir))
    return docs
